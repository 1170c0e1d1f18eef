-- Messages that cannot be decoded, as records of the dead-letter topic.
WITH r AS (
  SELECT topic, kpartition, koffset, any_value(value) AS value, any_value(msg_key) AS msg_key, any_value(broker_ts) AS broker_ts, count(*) AS copies
  FROM bus_messages GROUP BY topic, kpartition, koffset
), j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS env FROM r
), b AS (
  SELECT *, json_extract_string(env, '$.jsonString') AS body_text FROM j
), w AS (
  SELECT *, CASE WHEN json_valid(body_text) AND json_type(body_text) = 'OBJECT' THEN body_text END AS body,
         string_split(body_text, '|') AS f
  FROM b
), c AS (
  SELECT *, json_extract_string(body, '$.word') AS word, json_type(body, '$.count') AS ct,
         json_extract_string(body, '$.count') AS cs
  FROM w
), judged AS (
  SELECT topic, kpartition, koffset, msg_key, value,
    CASE WHEN topic = 'wc-envelopes' THEN
           env IS NOT NULL AND body IS NOT NULL AND word IS NOT NULL AND
           (ct IS NULL OR ct = 'NULL' OR (ct IN ('BIGINT', 'UBIGINT') AND TRY_CAST(cs AS BIGINT) IS NOT NULL)
            OR (ct = 'VARCHAR' AND regexp_full_match(cs, '-?[0-9]+') AND TRY_CAST(cs AS BIGINT) IS NOT NULL))
         WHEN topic = 'tally-envelopes' THEN
           env IS NOT NULL AND len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
         ELSE false END AS good
  FROM c
)
SELECT topic AS source_topic, kpartition AS source_kpartition, koffset AS source_koffset, 'dead-letter' AS topic,
       msg_key AS "key", value, 'rejected' AS reason
FROM judged WHERE NOT coalesce(good, false) AND topic IN ('wc-envelopes', 'tally-envelopes')
