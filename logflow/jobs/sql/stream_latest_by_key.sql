SELECT key_text, partition_id, msg_offset, appended_at, message
FROM records WHERE topic = 'device.state' AND key_text IS NOT NULL
QUALIFY message IS NOT NULL AND row_number() OVER (
    PARTITION BY key_text ORDER BY appended_at DESC, partition_id DESC, msg_offset DESC) = 1
