-- 'amount key' lines: whitespace tokens, a signed long amount first, the key second.
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'amount_key'
), t AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''::VARCHAR] WHEN trimmed = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END AS toks
  FROM l
), p AS (
  SELECT *, CASE WHEN len(toks) >= 2 AND regexp_full_match(toks[1], '-?[0-9]+')
                 THEN TRY_CAST(toks[1] AS BIGINT) END AS amount
  FROM t
)
SELECT path, line_no, amount, CASE WHEN amount IS NOT NULL THEN toks[2] END AS key,
       CASE WHEN amount IS NULL THEN 'rejected' END AS reject_reason
FROM p
