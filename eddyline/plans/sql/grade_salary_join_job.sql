-- Every grade/salary pair with the same name in the same 2 s ingestion-time window.
SELECT g.name, epoch_ms(g.arrival_ts) - epoch_ms(g.arrival_ts) % 2000 AS window_start, g.grade, s.salary
FROM grades g JOIN salaries s
  ON g.name = s.name
 AND epoch_ms(g.arrival_ts) - epoch_ms(g.arrival_ts) % 2000 = epoch_ms(s.arrival_ts) - epoch_ms(s.arrival_ts) % 2000
