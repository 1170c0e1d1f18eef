-- Sums over consecutive pairs of records per key, with the first record's tag.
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
, n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY broker_ts, kpartition, koffset) AS n FROM tallies)
SELECT key, n AS end_n, lag(tag) OVER (PARTITION BY key ORDER BY n) AS tag,
       CAST(sum(amount) OVER (PARTITION BY key ORDER BY n ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS amount_sum
FROM n QUALIFY n % 2 = 0
