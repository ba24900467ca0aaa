SELECT topic, partition_id, msg_offset, message
FROM records JOIN checked_requests USING (topic, partition_id)
WHERE (namespace, root_path, group_id) = ('mykafka', '/consumers/offsets', 'billing')
    AND outcome = 'applied' AND msg_offset >= target_offset
