-- The countdown loop as a recursive query: step v -> v - 1 while the result is positive.
WITH RECURSIVE steps(seq, step, value) AS (
  SELECT seq, 1, CAST(qty - 1 AS BIGINT) FROM timed_events WHERE qty IS NOT NULL
  UNION ALL
  SELECT seq, step + 1, value - 1 FROM steps WHERE value > 0
)
SELECT seq, CAST(step AS INTEGER) AS step, value, value > 0 AS fed_back FROM steps
