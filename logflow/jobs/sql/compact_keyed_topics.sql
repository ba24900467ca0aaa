SELECT topic, partition_id, msg_offset, count(*) OVER same_key AS versions, message
FROM records JOIN topic_settings USING (topic)
WHERE cleanup_policy = 'compact' AND msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_id, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
