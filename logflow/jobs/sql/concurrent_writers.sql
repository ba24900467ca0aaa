WITH held AS (
    SELECT DISTINCT job_id, run_no, namespace, root_path, group_id, topic, partition_id,
        min(batch_time) OVER run AS first_at, max(batch_time) OVER run AS last_at
    FROM ranges JOIN consumer_jobs USING (job_id) WHERE group_id <> ''
    WINDOW run AS (PARTITION BY job_id, run_no))
SELECT a.job_id AS job_a, a.run_no AS run_a, b.job_id AS job_b, b.run_no AS run_b,
    greatest(a.first_at, b.first_at) AS overlap_start, least(a.last_at, b.last_at) AS overlap_end,
    count(*) AS shared_partitions
FROM held a JOIN held b USING (namespace, root_path, group_id, topic, partition_id)
WHERE a.job_id < b.job_id AND a.first_at <= b.last_at AND b.first_at <= a.last_at
GROUP BY ALL
