WITH earlier AS (
    SELECT namespace, root_path, group_id, topic, partition_id,
        arg_max(committed_offset, commit_seq) AS restored_offset
    FROM commits WHERE committed_at <= TIMESTAMPTZ '2025-03-07 00:00:00+00' GROUP BY ALL)
SELECT namespace, root_path, group_id, topic, partition_id, committed_offset AS current_offset,
    restored_offset, committed_offset - restored_offset AS offsets_back
FROM current_commits JOIN earlier USING (namespace, root_path, group_id, topic, partition_id)
WHERE committed_offset <> restored_offset
