-- Running amount totals per key in arrival order, with the key's first tag.
WITH b AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM bus_messages WHERE topic = 'tally-envelopes'
), p AS (
  SELECT *, string_split(json_extract_string(j, '$.jsonString'), '|') AS f FROM b
), ok AS (
  SELECT *, CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS amount
  FROM p
)
, tallies AS (
  SELECT DISTINCT kpartition, koffset, broker_ts, epoch_ms(broker_ts) AS bms, f[1] AS key, f[2] AS tag, amount
  FROM ok WHERE amount IS NOT NULL
)
SELECT key, kpartition, koffset,
       first(tag ORDER BY broker_ts, kpartition, koffset) OVER (PARTITION BY key) AS first_tag,
       CAST(sum(amount) OVER (PARTITION BY key ORDER BY broker_ts, kpartition, koffset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM tallies
