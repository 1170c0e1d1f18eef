-- qty - 1 and the branch it goes to; null goes to 'rest'.
SELECT seq, CAST(qty - 1 AS BIGINT) AS v, CASE WHEN qty - 1 > 0 THEN 'positive' ELSE 'rest' END AS branch FROM timed_events
