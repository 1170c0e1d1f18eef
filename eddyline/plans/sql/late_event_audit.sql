-- on_time / late_kept / dropped under a 10 minute bounded watermark and 1 hour windows.
WITH p AS (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
)
, c AS (
  SELECT seq, event_ms, event_ms - event_ms % 3600000 + 3600000 AS window_end,
         CASE WHEN prior IS NOT NULL THEN greatest(prior, 0) - 600000 END AS wm
  FROM p
)
SELECT seq, window_end, wm AS watermark_before,
       CASE WHEN wm IS NULL OR event_ms > wm THEN 'on_time' WHEN window_end - 1 <= wm THEN 'dropped' ELSE 'late_kept' END AS class
FROM c
