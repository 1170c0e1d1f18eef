-- Offset range, distinct offsets, gaps and redelivered copies per topic and partition.
SELECT topic, kpartition, min(koffset) AS min_offset, max(koffset) AS max_offset,
       count(DISTINCT koffset) AS distinct_offsets,
       max(koffset) - min(koffset) + 1 - count(DISTINCT koffset) AS missing_offsets,
       count(*) - count(DISTINCT koffset) AS redelivered
FROM bus_messages GROUP BY topic, kpartition
