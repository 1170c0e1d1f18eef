-- 'word time' lines: tokens are runs of ASCII letters, digits and underscore.
WITH t AS (
  SELECT path, line_no,
         list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
  FROM landed_lines WHERE feed = 'word_time'
), p AS (
  SELECT *, CASE WHEN len(toks) >= 2 AND regexp_full_match(toks[2], '[0-9]+')
                 THEN TRY_CAST(toks[2] AS BIGINT) END AS ms
  FROM t
)
SELECT path, line_no,
       CASE WHEN ms IS NOT NULL THEN toks[1] END AS word,
       CASE WHEN ms IS NOT NULL THEN 1::BIGINT END AS count,
       ms AS event_ms,
       CASE WHEN ms IS NULL THEN 'rejected' END AS reject_reason
FROM p
