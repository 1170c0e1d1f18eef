-- qty sum per key and minute with payload and time of the last-arrived row.
SELECT src_key, event_ms - event_ms % 60000 AS window_start, CAST(sum(qty) AS BIGINT) AS qty_sum,
       arg_max(payload, seq) AS last_payload, arg_max(event_ms, seq) AS last_event_ms
FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL GROUP BY ALL
