WITH counted AS (
    SELECT job_id, batch_time, topic, partition_id, count(*) AS n FROM range_records GROUP BY ALL)
SELECT job_id, batch_time, count(*) AS partitions, count(*) - count(n) AS idle_partitions,
    sum(greatest(until_offset - from_offset, 0))::BIGINT AS offset_width,
    coalesce(sum(n), 0)::BIGINT AS records, count(n) = 0 AS is_empty
FROM ranges LEFT JOIN counted USING (job_id, batch_time, topic, partition_id)
GROUP BY job_id, batch_time
