-- For each day and qualifier: cells added, changed and left alone by the day's asset lines, and all cells after it.
WITH w AS (
  SELECT seq, row_key, epoch_ms(written_ts) // 86400000 * 86400000 AS day, string_split(line, ',') AS f
  FROM asset_moves WHERE line IS NOT NULL AND line <> ''
), c AS (
  SELECT day, row_key, q, arg_max(v, seq) AS v, max(seq) AS seq
  FROM (SELECT day, row_key, seq, unnest(['type', 'area', 'sku']) AS q, unnest(f[1:3]) AS v FROM w WHERE len(f) >= 3)
  GROUP BY ALL
), p AS (
  SELECT *, max(seq) OVER b AS old_seq, arg_max(v, seq) OVER b AS old_v FROM c
  WINDOW b AS (PARTITION BY row_key, q ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT day, q, count(*) FILTER (old_seq IS NULL) AS inserted, count(*) FILTER (seq > old_seq AND v <> old_v) AS changed, count(*) AS n
  FROM p GROUP BY day, q
)
SELECT day AS day_start, q AS qualifier, inserted, changed, n - inserted - changed AS unchanged,
       CAST(sum(inserted) OVER (PARTITION BY q ORDER BY day) AS BIGINT) AS stored
FROM r
