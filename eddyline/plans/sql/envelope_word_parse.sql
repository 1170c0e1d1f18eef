-- Word-count envelopes: header fields, word and count (JSON integer, quoted integer, or 0 when missing).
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
, h AS (
  SELECT *, CASE WHEN coalesce(is_obj, false) THEN j END AS jo FROM ok
), ct AS (
  SELECT *, json_type(jo, '$.messageHeader.createTime') AS tt,
         json_extract_string(jo, '$.messageHeader.createTime') AS ts FROM h
)
SELECT kpartition, koffset,
       json_extract_string(jo, '$.messageHeader.serialNo') AS serial_no,
       json_extract_string(jo, '$.messageHeader.systemSourceId') AS system_source_id,
       CASE WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts AS BIGINT)
            WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN epoch_ms(TRY_CAST(ts AS TIMESTAMPTZ))
            WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN epoch_ms(TRY_CAST(ts AS TIMESTAMP)) END AS create_ms,
       json_extract_string(jo, '$.messageHeader.messageType') AS message_type,
       CASE WHEN good THEN w END AS word, CASE WHEN good THEN cnt END AS count,
       CASE WHEN NOT good THEN 'rejected' END AS reject_reason
FROM ct
