-- Watermark before each row: max(0, largest earlier event time) - 5100.
WITH p AS (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
)
SELECT seq, event_ms, CASE WHEN prior IS NOT NULL THEN greatest(prior, 0) - 5100 END AS watermark_before FROM p
