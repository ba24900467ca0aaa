WITH cuts AS (
    SELECT topic, partition_id, coalesce(
        min(msg_offset) FILTER (cleanup_policy IS DISTINCT FROM 'delete' OR retention_hours IS NULL
            OR appended_at >= TIMESTAMPTZ '2025-03-15 00:00:00+00' - to_hours(retention_hours)),
        max(msg_offset) + 1) AS new_earliest
    FROM log_records LEFT JOIN topic_settings USING (topic) GROUP BY 1, 2)
SELECT topic, partition_id, new_earliest, count(*) FILTER (msg_offset >= new_earliest) AS kept,
    count(*) FILTER (msg_offset < new_earliest) AS deleted,
    sum(if(msg_offset < new_earliest, payload_bytes, 0))::BIGINT AS deleted_bytes
FROM records JOIN cuts USING (topic, partition_id) GROUP BY 1, 2, 3
