-- One row per record id; copies are identical.
SELECT DISTINCT topic, kpartition, koffset, broker_ts, msg_key, value FROM bus_messages
