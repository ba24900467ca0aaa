SELECT namespace, root_path, group_id, topic, partition_id, msg_offset, message
FROM current_commits JOIN partition_bounds USING (topic, partition_id)
JOIN records USING (topic, partition_id)
WHERE msg_offset >= committed_offset AND msg_offset < earliest_offset
