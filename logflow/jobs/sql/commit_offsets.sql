WITH last_batches AS (
    SELECT job_id, max(batch_time) AS batch_time
    FROM (SELECT job_id, batch_time FROM ranges GROUP BY ALL HAVING count(task_ms) = count(*))
    GROUP BY job_id),
writes AS (
    SELECT * FROM ranges JOIN last_batches USING (job_id, batch_time)
    JOIN consumer_jobs USING (job_id)
    WHERE group_id <> ''
    QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id
        ORDER BY batch_time DESC, job_id DESC) = 1)
SELECT namespace, root_path, group_id, topic, partition_id, c.committed_offset AS previous_offset,
    coalesce(until_offset, c.committed_offset) AS committed_offset,
    until_offset IS NOT NULL AS written
FROM current_commits c FULL JOIN writes USING (namespace, root_path, group_id, topic, partition_id)
