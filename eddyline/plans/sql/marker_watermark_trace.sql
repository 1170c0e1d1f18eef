-- Watermark moved only by marker rows.
WITH p AS (
  SELECT *, max(CASE WHEN marker AND event_ms IS NOT NULL THEN event_ms END)
              OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM timed_events
)
SELECT seq, wm AS watermark_before, event_ms < wm AS behind FROM p
