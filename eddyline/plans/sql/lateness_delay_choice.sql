-- Counts per class for each candidate delay.
WITH p AS (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
)
, d AS (SELECT unnest([0, 1000, 5100, 10000, 60000, 600000, 3600000]) AS delay_ms),
c AS (
  SELECT d.delay_ms, p.event_ms, p.event_ms - p.event_ms % 3600000 + 3600000 AS window_end,
         CASE WHEN p.prior IS NOT NULL THEN greatest(p.prior, 0) - d.delay_ms END AS wm
  FROM p, d
), k AS (
  SELECT delay_ms, CASE WHEN wm IS NULL OR event_ms > wm THEN 'on_time' WHEN window_end - 1 <= wm THEN 'dropped' ELSE 'late_kept' END AS cls
  FROM c
)
SELECT CAST(delay_ms AS BIGINT) AS delay_ms, count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'late_kept') AS late_kept, count(*) FILTER (WHERE cls = 'dropped') AS dropped,
       count(*) FILTER (WHERE cls = 'dropped') / count(*) AS dropped_share
FROM k GROUP BY delay_ms
