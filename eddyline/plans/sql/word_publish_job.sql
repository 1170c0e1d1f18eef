-- Decoded word records rendered as unkeyed 'word-out' records with the record time as a header.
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
SELECT kpartition AS source_kpartition, koffset AS source_koffset, 'word-out' AS topic, NULL::VARCHAR AS key,
       word || ' : ' || count AS value, CAST(bms AS VARCHAR) AS event_ms
FROM words
