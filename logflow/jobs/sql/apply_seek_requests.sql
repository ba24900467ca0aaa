SELECT request_id, outcome, committed_offset AS offset_before,
    coalesce(max(target_offset) FILTER (outcome = 'applied') OVER (
        PARTITION BY namespace, root_path, group_id, topic, partition_id), committed_offset)
        AS offset_after
FROM checked_requests
LEFT JOIN current_commits USING (namespace, root_path, group_id, topic, partition_id)
