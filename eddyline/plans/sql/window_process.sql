-- The example window function: rows, distinct payloads, median qty and a label per key and minute.
WITH g AS (
  SELECT src_key, event_ms - event_ms % 60000 AS window_start, event_ms - event_ms % 60000 + 60000 AS window_end,
         count(*) AS rows, count(DISTINCT payload) AS distinct_payloads, median(qty) AS median_qty
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL GROUP BY ALL
)
SELECT *, 'Window: [' || window_start || ', ' || window_end || ')count: ' || rows AS label FROM g
