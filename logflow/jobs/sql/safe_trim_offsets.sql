WITH trims AS (
    SELECT topic, partition_id, earliest_offset, count(*) AS jobs, min(start_offset) AS trim_offset,
        first(job_id ORDER BY start_offset, job_id) AS slowest_job
    FROM job_starts GROUP BY ALL)
SELECT t.topic, t.partition_id, jobs, trim_offset, slowest_job, count(msg_offset) AS free_records,
    coalesce(sum(payload_bytes), 0)::BIGINT AS free_bytes
FROM trims t LEFT JOIN records r ON r.topic = t.topic AND r.partition_id = t.partition_id
    AND msg_offset >= earliest_offset AND msg_offset < trim_offset
GROUP BY 1, 2, 3, 4, 5
