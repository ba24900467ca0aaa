WITH checked AS (
    SELECT g.*, EXISTS (FROM commits c WHERE c.namespace = j.namespace AND c.root_path = j.root_path
        AND c.group_id = j.group_id AND c.topic = g.topic AND c.partition_id = g.partition_id
        AND committed_offset = until_offset
        AND abs(epoch_us(committed_at) - epoch_us(batch_time)) <= 15 * 60 * 1000000) AS saved
    FROM ranges g JOIN consumer_jobs j USING (job_id)
    WHERE task_ms IS NOT NULL AND until_offset > from_offset AND group_id <> '')
SELECT job_id, batch_time, topic, partition_id, from_offset, until_offset,
    bool_or(saved) OVER (PARTITION BY job_id, batch_time) AS partly_saved
FROM checked QUALIFY NOT saved
