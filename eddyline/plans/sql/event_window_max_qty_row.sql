-- Per key and minute, the row with the largest qty; the smallest seq wins ties.
SELECT src_key, event_ms - event_ms % 60000 AS window_start, seq, payload, qty, event_ms
FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL AND qty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_key, event_ms - event_ms % 60000 ORDER BY qty DESC, seq) = 1
