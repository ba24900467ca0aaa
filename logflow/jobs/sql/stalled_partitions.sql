WITH streaks AS (
    SELECT namespace, root_path, group_id, topic, partition_id, committed_offset AS stuck_offset,
        count(*) AS commits, min(committed_at) AS since, max(committed_at) AS last_at
    FROM commits c
    WHERE NOT EXISTS (FROM commits later WHERE later.namespace = c.namespace
        AND later.root_path = c.root_path AND later.group_id = c.group_id AND later.topic = c.topic
        AND later.partition_id = c.partition_id AND later.commit_seq > c.commit_seq
        AND later.committed_offset <> c.committed_offset)
    GROUP BY ALL)
SELECT s.*, count(*) AS waiting_records
FROM streaks s JOIN records USING (topic, partition_id)
WHERE commits >= 3 AND last_at >= since + INTERVAL 24 HOUR
    AND msg_offset >= stuck_offset AND appended_at <= last_at - INTERVAL 1 HOUR
GROUP BY ALL
