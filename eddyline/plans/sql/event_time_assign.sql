-- Event time, else arrival time, with a UTC millisecond rendering.
SELECT seq, coalesce(event_ms, epoch_ms(arrival_ts)) AS ts_ms, event_ms IS NULL AS from_arrival,
       strftime(make_timestamp(coalesce(event_ms, epoch_ms(arrival_ts)) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS ts_text
FROM timed_events
