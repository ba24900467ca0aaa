SELECT * FROM (
    SELECT namespace, root_path, group_id, topic, partition_id,
        CASE WHEN NOT EXISTS (FROM consumer_jobs j WHERE j.namespace = c.namespace
                AND j.root_path = c.root_path AND j.group_id = c.group_id) THEN 'no_job'
            WHEN NOT EXISTS (FROM job_topics j WHERE j.namespace = c.namespace
                AND j.root_path = c.root_path AND j.group_id = c.group_id AND j.topic = c.topic)
                THEN 'unsubscribed'
            WHEN NOT EXISTS (FROM partition_bounds b
                WHERE b.topic = c.topic AND b.partition_id = c.partition_id) THEN 'partition_gone'
            END AS reason,
        committed_offset, committed_at, commits
    FROM (
        SELECT namespace, root_path, group_id, topic, partition_id,
            arg_max(committed_offset, commit_seq) AS committed_offset,
            arg_max(committed_at, commit_seq) AS committed_at, count(*) AS commits
        FROM commits GROUP BY ALL) c)
WHERE reason IS NOT NULL
