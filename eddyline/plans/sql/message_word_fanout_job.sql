-- Decoded word records (once per record) as raw rows, pair sums in arrival order and 10 s window sums.
WITH b AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM bus_messages WHERE topic = 'wc-envelopes'
), e AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj,
         json_extract_string(j, '$.jsonString') AS body_text
  FROM b
), d AS (
  SELECT *, CASE WHEN json_valid(body_text) AND json_type(body_text) = 'OBJECT' THEN body_text END AS body FROM e
), c AS (
  SELECT *, json_extract_string(body, '$.word') AS w, json_type(body, '$.count') AS ct,
         json_extract_string(body, '$.count') AS cs
  FROM d
), p AS (
  SELECT *, CASE WHEN ct IS NULL OR ct = 'NULL' THEN 0::BIGINT
                 WHEN ct IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(cs AS BIGINT)
                 WHEN ct = 'VARCHAR' AND regexp_full_match(cs, '-?[0-9]+') THEN TRY_CAST(cs AS BIGINT) END AS cnt
  FROM c
), ok AS (
  SELECT *, coalesce(is_obj, false) AND body IS NOT NULL AND w IS NOT NULL AND cnt IS NOT NULL AS good FROM p
)
, words AS (
  SELECT DISTINCT kpartition, koffset, broker_ts, epoch_ms(broker_ts) AS bms, w AS word, cnt AS count FROM ok WHERE good
)
, n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY broker_ts, kpartition, koffset) AS n FROM words),
pairs AS (
  SELECT word, n, sum(count) OVER (PARTITION BY word ORDER BY n ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS s FROM n
)
SELECT 'raw' AS branch, word, count, NULL::BIGINT AS window_start, NULL::BIGINT AS window_end FROM words
UNION ALL
SELECT 'count', word, CAST(s AS BIGINT), NULL, NULL FROM pairs WHERE n % 2 = 0
UNION ALL
SELECT 'time', word, CAST(sum(count) AS BIGINT), bms - bms % 10000, bms - bms % 10000 + 10000 FROM words
GROUP BY word, bms - bms % 10000
