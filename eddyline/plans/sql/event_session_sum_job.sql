-- Event-time sessions per key with a 3 ms gap.
WITH m AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY src_key ORDER BY event_ms, seq) <= 3 THEN 0 ELSE 1 END AS is_new
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
), s AS (SELECT *, sum(is_new) OVER (PARTITION BY src_key ORDER BY event_ms, seq) AS sid FROM m)
SELECT src_key, min(event_ms) AS session_start, max(event_ms) + 3 AS session_end,
       CAST(sum(qty) AS BIGINT) AS qty_sum, count(*) AS rows
FROM s GROUP BY src_key, sid
