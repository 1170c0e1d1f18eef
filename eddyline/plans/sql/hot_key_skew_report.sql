-- The 10 most frequent keys per source and their share of the source's keyed rows.
WITH c AS (
  SELECT 'bus_messages' AS source, msg_key AS key, count(*) AS rows FROM bus_messages WHERE msg_key IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'timed_events', src_key, count(*) FROM timed_events WHERE src_key IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'asset_moves', row_key, count(*) FROM asset_moves WHERE row_key IS NOT NULL GROUP BY ALL
)
SELECT source, CAST(rank AS INTEGER) AS rank, key, rows, share FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY rows DESC, key) AS rank,
         rows / sum(rows) OVER (PARTITION BY source) AS share
  FROM c
) WHERE rank <= 10
