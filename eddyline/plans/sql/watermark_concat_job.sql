-- Payloads concatenated per key and 15 s window in arrival order, rows passed by the watermark dropped.
WITH p AS (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
)
, k AS (
  SELECT *, event_ms - event_ms % 15000 AS window_start,
         CASE WHEN prior IS NOT NULL THEN greatest(prior, 0) - 5100 END AS wm
  FROM p
)
SELECT src_key, window_start, window_start + 15000 AS window_end, string_agg(payload, '' ORDER BY seq) AS concat,
       count(*) AS rows, src_key || ':' || string_agg(payload, '' ORDER BY seq) AS rendered
FROM k WHERE wm IS NULL OR window_start + 15000 - 1 > wm
GROUP BY src_key, window_start
