SELECT topic, partition_id, min(msg_offset) AS msg_offset, count(*) AS copies
FROM records WHERE created_at IS NOT NULL
GROUP BY topic, partition_id, created_at, msg_key, msg_value
UNION ALL
SELECT topic, partition_id, msg_offset, 1 FROM records WHERE created_at IS NULL
