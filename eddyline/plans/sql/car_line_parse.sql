-- '(car,speed,distance,ms)' lines: first and last character removed, exactly four comma fields.
WITH t AS (
  SELECT path, line_no,
         string_split(CASE WHEN length(line) >= 2 THEN substring(line, 2, length(line) - 2) ELSE '' END, ',') AS f
  FROM landed_lines WHERE feed = 'cars'
), p AS (
  SELECT path, line_no, len(f) = 4 AS four,
         CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS car,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS speed,
         CASE WHEN regexp_full_match(f[3], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS distance,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ms
  FROM t
), ok AS (
  SELECT *, four AND car IS NOT NULL AND speed IS NOT NULL AND distance IS NOT NULL AND ms IS NOT NULL AS good FROM p
)
SELECT path, line_no,
       CASE WHEN good THEN car END AS car, CASE WHEN good THEN speed END AS speed,
       CASE WHEN good THEN distance END AS distance, CASE WHEN good THEN ms END AS ms,
       CASE WHEN NOT good THEN 'rejected' END AS reject_reason
FROM ok
