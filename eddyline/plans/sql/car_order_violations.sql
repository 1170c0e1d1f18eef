-- Accepted car lines against an ascending watermark over the whole feed in arrival order.
WITH t AS (
  SELECT path, line_no, landed_ts,
         string_split(CASE WHEN length(line) >= 2 THEN substring(line, 2, length(line) - 2) ELSE '' END, ',') AS f
  FROM landed_lines WHERE feed = 'cars'
), acc AS (
  SELECT path, line_no, landed_ts, TRY_CAST(f[4] AS BIGINT) AS ms FROM t
  WHERE len(f) = 4 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
), w AS (
  SELECT *, max(ms) OVER (ORDER BY landed_ts, path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm
  FROM acc
)
SELECT path, line_no, ms, wm AS watermark_before, coalesce(ms <= wm, false) AS out_of_order FROM w
