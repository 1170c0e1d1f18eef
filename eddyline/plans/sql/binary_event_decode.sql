-- 8-byte frames: little-endian signed address and type ordinal 0-6 (a-g).
WITH f AS (
  SELECT *, octet_length(payload) AS n, hex(payload) AS h FROM binary_frames
), d AS (
  SELECT *,
    CASE WHEN n >= 8 THEN ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT END AS o_u,
    CASE WHEN n >= 8 THEN ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT END AS a_u
  FROM f
), e AS (
  SELECT *, CASE WHEN o_u >= 2147483648 THEN o_u - 4294967296 ELSE o_u END AS ord,
         CAST(CASE WHEN a_u >= 2147483648 THEN a_u - 4294967296 ELSE a_u END AS INTEGER) AS address,
         CASE WHEN n >= 8 THEN ('0x' || substr(h, 7, 2))::INT || '.' || ('0x' || substr(h, 5, 2))::INT || '.' ||
         ('0x' || substr(h, 3, 2))::INT || '.' || ('0x' || substr(h, 1, 2))::INT END AS ip
  FROM d
), ok AS (
  SELECT *, payload IS NOT NULL AND n >= 8 AND ord BETWEEN 0 AND 6 AS good,
         ['a','b','c','d','e','f','g'][ord + 1] AS type
  FROM e
)
SELECT kpartition, koffset, CASE WHEN good THEN address END AS address, CASE WHEN good THEN ip END AS ip,
       CASE WHEN good THEN type END AS type, CASE WHEN good THEN 'Event ' || ip || ' : ' || type END AS label,
       CASE WHEN NOT coalesce(good, false) THEN 'rejected' END AS reject_reason
FROM ok
