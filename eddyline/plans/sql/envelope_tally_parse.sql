-- Tally envelopes: 'key|tag|amount' bodies with a signed long amount.
WITH b AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM bus_messages WHERE topic = 'tally-envelopes'
), p AS (
  SELECT *, string_split(json_extract_string(j, '$.jsonString'), '|') AS f FROM b
), ok AS (
  SELECT *, CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS amount
  FROM p
)
SELECT kpartition, koffset, CASE WHEN amount IS NOT NULL THEN f[1] END AS key,
       CASE WHEN amount IS NOT NULL THEN f[2] END AS tag, amount,
       CASE WHEN amount IS NULL THEN 'rejected' END AS reject_reason
FROM ok
