SELECT namespace, root_path, group_id, topic, count(*) AS partitions,
    sum(greatest(0, latest_offset - CASE
        WHEN committed_offset < earliest_offset THEN earliest_offset
        WHEN committed_offset > latest_offset THEN latest_offset ELSE committed_offset END))::BIGINT
        AS total_lag,
    count(*) FILTER (committed_offset < earliest_offset OR committed_offset > latest_offset)
        AS out_of_range,
    max(commit_seq) AS last_commit_seq
FROM current_commits JOIN partition_bounds USING (topic, partition_id) GROUP BY 1, 2, 3, 4
