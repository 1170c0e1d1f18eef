-- The example fold: payloads concatenated in arrival order, qty summed (null as 0), first event time kept.
SELECT src_key, event_ms - event_ms % 15000 AS window_start, event_ms - event_ms % 15000 + 15000 AS window_end,
       string_agg(payload, '' ORDER BY seq) AS payload, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS qty,
       arg_min(event_ms, seq) AS event_ms
FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL GROUP BY ALL
