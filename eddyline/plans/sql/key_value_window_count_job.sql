-- Accepted 'key,value' rows per key in 5 s landing-time windows, with a text label.
WITH t AS (
  SELECT epoch_ms(landed_ts) AS lms, string_split(line, ',') AS f FROM landed_lines WHERE feed = 'key_value'
), acc AS (
  SELECT f[1] AS key, lms FROM t
  WHERE len(f) = 2 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
), c AS (
  SELECT key, lms - (lms % 5000) AS window_start, lms - (lms % 5000) + 5000 AS window_end, count(*) AS count
  FROM acc GROUP BY ALL
)
SELECT *, 'Window: [' || window_start || ', ' || window_end || ')count: ' || count AS label FROM c
