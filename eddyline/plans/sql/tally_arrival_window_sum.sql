-- Amount sums and record counts per key and 10 s window of broker time.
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
SELECT key, bms - bms % 10000 AS window_start, bms - bms % 10000 + 10000 AS window_end,
       CAST(sum(amount) AS BIGINT) AS amount_sum, count(*) AS records
FROM tallies GROUP BY ALL
