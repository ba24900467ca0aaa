SELECT job_id, topic, partition_id, earliest_offset, latest_offset, committed_offset, start_offset,
    CASE WHEN committed_offset IS NULL THEN 'no_commit'
        WHEN committed_offset < earliest_offset THEN 'below_earliest'
        WHEN committed_offset > latest_offset THEN 'above_latest'
        ELSE 'in_range' END AS status,
    latest_offset - start_offset AS backlog
FROM job_starts
UNION ALL
SELECT job_id, topic, partition_id, NULL, NULL, committed_offset, NULL, 'orphaned', NULL
FROM job_topics JOIN current_commits USING (namespace, root_path, group_id, topic)
ANTI JOIN partition_bounds USING (topic, partition_id)
WHERE group_id <> ''
