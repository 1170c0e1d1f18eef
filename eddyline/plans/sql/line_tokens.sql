-- Chatter lines split at each single ASCII whitespace character; trailing empty tokens dropped,
-- an empty line is one empty token, a whitespace-only line has none.
WITH l AS (
  SELECT path, line_no, line,
         regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS trimmed
  FROM landed_lines WHERE feed = 'chatter'
), t AS (
  SELECT path, line_no,
         CASE WHEN line = '' THEN [''::VARCHAR]
              WHEN trimmed = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(trimmed, '[ \t\n\x0B\f\r]') END AS toks
  FROM l
)
SELECT path, line_no, CAST(i AS INTEGER) AS pos, toks[i + 1] AS token
FROM t, unnest(range(len(toks))) AS r(i)
