WITH rewinds AS (
    SELECT commit_seq, namespace, root_path, group_id, topic, partition_id,
        lag(committed_offset) OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id
            ORDER BY commit_seq) AS previous_offset,
        committed_offset
    FROM commits QUALIFY committed_offset < previous_offset)
SELECT w.*, count(msg_offset) AS replayed_records
FROM rewinds w LEFT JOIN records r ON r.topic = w.topic AND r.partition_id = w.partition_id
    AND msg_offset >= committed_offset AND msg_offset < previous_offset
GROUP BY ALL
