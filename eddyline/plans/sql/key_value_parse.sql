-- 'key,value' lines; value_drop compares with the largest earlier accepted value in arrival order.
WITH t AS (
  SELECT path, line_no, landed_ts, string_split(line, ',') AS f
  FROM landed_lines WHERE feed = 'key_value'
), p AS (
  SELECT *, CASE WHEN len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+')
                 THEN TRY_CAST(f[2] AS BIGINT) END AS value
  FROM t
), w AS (
  SELECT *, max(value) OVER (ORDER BY landed_ts, path, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p
)
SELECT path, line_no, CASE WHEN value IS NOT NULL THEN f[1] END AS key, value,
       CASE WHEN value IS NOT NULL THEN coalesce(value < prior, false) END AS value_drop,
       CASE WHEN value IS NULL THEN 'rejected' END AS reject_reason
FROM w
