-- Milliseconds from a message's creation to the bus, per topic and hour.
WITH r AS (
  SELECT topic, kpartition, koffset, any_value(value) AS value, epoch_ms(any_value(broker_ts)) AS ms
  FROM bus_messages GROUP BY topic, kpartition, koffset
), j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS env FROM r
), t AS (
  SELECT *, json_type(env, '$.messageHeader.createTime') AS tt, json_extract_string(env, '$.messageHeader.createTime') AS ts FROM j
), d AS (
  SELECT topic, ms - ms % 3600000 AS hour_start, ms - CASE
    WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts AS BIGINT)
    WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
      THEN epoch_ms(TRY_CAST(ts AS TIMESTAMPTZ))
    WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
      THEN epoch_ms(TRY_CAST(ts AS TIMESTAMP)) END AS delay
  FROM t
), c AS (
  SELECT *, row_number() OVER (PARTITION BY topic, hour_start ORDER BY delay NULLS LAST) AS n,
         count(delay) OVER (PARTITION BY topic, hour_start) AS timed
  FROM d
)
SELECT topic, hour_start, count(delay) AS timed, count(*) - count(delay) AS untimed,
       min(delay) FILTER (WHERE 100 * n >= 50 * timed) AS p50_ms, min(delay) FILTER (WHERE 100 * n >= 99 * timed) AS p99_ms,
       max(delay) AS max_ms
FROM c GROUP BY topic, hour_start
