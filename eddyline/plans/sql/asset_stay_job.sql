-- Each way in of an asset with its next way out.
WITH f AS (
  SELECT seq, row_key, epoch_ms(written_ts) AS ms, string_split(line, ',') AS f FROM asset_moves WHERE line IS NOT NULL AND line <> ''
), m AS (
  SELECT seq, row_key, ms, f[1] AS type, f[2] AS area FROM f WHERE len(f) >= 3 AND f[1] IN ('in', 'out')
), n AS (
  SELECT *, lead(type) OVER w AS next_type, lead(ms) OVER w AS next_ms FROM m WINDOW w AS (PARTITION BY row_key ORDER BY seq)
)
SELECT seq AS in_seq, row_key, n.area, coalesce(p.province, '') AS province, ms AS in_ms,
       CASE WHEN next_type = 'out' THEN next_ms END AS out_ms, CASE WHEN next_type = 'out' THEN next_ms - ms END AS stay_ms
FROM n LEFT JOIN area_provinces p ON n.area = p.area WHERE type = 'in'
