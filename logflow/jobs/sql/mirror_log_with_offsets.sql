WITH retained AS (
    SELECT DISTINCT topic, partition_id, msg_offset
    FROM log_records JOIN partition_bounds USING (topic, partition_id)
    WHERE msg_offset >= earliest_offset AND msg_offset < latest_offset)
SELECT namespace, root_path, group_id, topic, partition_id, committed_offset AS old_offset,
    count(*) FILTER (msg_offset < committed_offset) AS new_offset,
    count(*) FILTER (msg_offset >= committed_offset) AS unread,
    min(msg_offset) FILTER (msg_offset >= committed_offset) AS next_old_offset
FROM current_commits
SEMI JOIN partition_bounds USING (topic, partition_id)
LEFT JOIN retained USING (topic, partition_id)
GROUP BY ALL
