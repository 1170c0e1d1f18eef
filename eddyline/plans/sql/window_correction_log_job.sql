-- Total of each key's 15 s window at closing (version 0) and after each row that came too late.
WITH p AS (
  SELECT *, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM timed_events WHERE NOT marker AND event_ms IS NOT NULL
)
, k AS (
  SELECT *, event_ms - event_ms % 15000 AS window_start, CASE WHEN prior IS NOT NULL THEN greatest(prior, 0) - 5100 END AS wm FROM p
)
, l AS (SELECT *, coalesce(window_start + 15000 - 1 <= wm, false) AS late FROM k)
, v AS (
  SELECT src_key, window_start, seq, late, sum(late::int) OVER w AS version, sum(qty) OVER w AS qty_sum, count(*) OVER w AS rows,
         lead(late) OVER (PARTITION BY src_key, window_start ORDER BY seq) AS next_late
  FROM l WINDOW w AS (PARTITION BY src_key, window_start ORDER BY seq ROWS UNBOUNDED PRECEDING)
)
SELECT src_key, window_start, window_start + 15000 AS window_end, CAST(version AS INT) AS version,
       CAST(qty_sum AS BIGINT) AS qty_sum, rows, CASE WHEN late THEN seq END AS late_seq
FROM v WHERE late OR next_late OR next_late IS NULL
