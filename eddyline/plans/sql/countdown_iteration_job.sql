-- Results of a loop that subtracts 1 from qty while it is positive, and those that were fed back.
WITH s AS (
  SELECT seq, unnest(range(1, greatest(qty, 1) + 1)) AS round, qty FROM timed_events WHERE qty IS NOT NULL
), v AS (SELECT seq, CAST(round AS INTEGER) AS round, CAST(qty - round AS BIGINT) AS value FROM s)
SELECT 'minusOne' AS label, * FROM v UNION ALL SELECT 'stillGreaterThanZero', * FROM v WHERE value > 0
