-- 'word,count,ms' lines with signed long count and time; extra fields ignored.
WITH t AS (
  SELECT path, line_no, string_split(line, ',') AS f FROM landed_lines WHERE feed = 'word_counts'
), p AS (
  SELECT path, line_no, f,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ms
  FROM t
), ok AS (SELECT *, len(f) >= 3 AND c IS NOT NULL AND ms IS NOT NULL AS good FROM p)
SELECT path, line_no, CASE WHEN good THEN f[1] END AS word, CASE WHEN good THEN c END AS count,
       CASE WHEN good THEN ms END AS ms, CASE WHEN NOT good THEN 'rejected' END AS reject_reason
FROM ok
