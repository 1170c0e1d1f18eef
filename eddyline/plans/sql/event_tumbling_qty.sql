-- qty sums and row counts per key and 1 minute event-time window.
SELECT src_key, event_ms - event_ms % 60000 AS window_start, event_ms - event_ms % 60000 + 60000 AS window_end,
       CAST(sum(qty) AS BIGINT) AS qty_sum, count(*) AS rows
FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL GROUP BY ALL
