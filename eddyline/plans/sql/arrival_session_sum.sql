-- Accepted amount lines per key over landing-time sessions with a 1 s gap.
WITH l AS (
  SELECT path, line_no, landed_ts, epoch_ms(landed_ts) AS lms, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'amount_key'
), t AS (
  SELECT *, CASE WHEN line = '' THEN [''::VARCHAR] WHEN trimmed = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END AS toks
  FROM l
), acc AS (
  SELECT path, line_no, landed_ts, lms, TRY_CAST(toks[1] AS BIGINT) AS amount, toks[2] AS key
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[1], '-?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
)
, m AS (
  SELECT *, CASE WHEN lms - lag(lms) OVER (PARTITION BY key ORDER BY lms, path, line_no) <= 1000 THEN 0 ELSE 1 END AS is_new
  FROM acc
), s AS (SELECT *, sum(is_new) OVER (PARTITION BY key ORDER BY lms, path, line_no) AS sid FROM m)
SELECT key, min(lms) AS session_start, max(lms) + 1000 AS session_end,
       CAST(sum(amount) AS BIGINT) AS amount_sum, count(*) AS lines
FROM s GROUP BY key, sid
