WITH spans AS (
    SELECT job_id, topic, partition_id, min(from_offset) AS span_from,
        max(until_offset) AS span_until
    FROM ranges WHERE task_ms IS NOT NULL GROUP BY ALL),
deliveries AS (
    SELECT job_id, topic, partition_id, msg_offset, count(*) AS times
    FROM range_records WHERE task_ms IS NOT NULL GROUP BY ALL)
SELECT s.*, count(r.msg_offset) - count(times) AS missed, count(*) FILTER (times = 1) AS single,
    count(*) FILTER (times > 1) AS repeated, coalesce(sum(times - 1), 0)::BIGINT AS extra_deliveries
FROM spans s
LEFT JOIN records r ON r.topic = s.topic AND r.partition_id = s.partition_id
    AND r.msg_offset >= span_from AND r.msg_offset < span_until
LEFT JOIN deliveries d ON d.job_id = s.job_id AND d.topic = s.topic
    AND d.partition_id = s.partition_id AND d.msg_offset = r.msg_offset
GROUP BY ALL
