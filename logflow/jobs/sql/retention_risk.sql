SELECT job_id, topic, count(*) AS records_at_risk,
    count(DISTINCT partition_id) AS partitions_at_risk,
    min(appended_at + to_hours(retention_hours)) AS first_expiry
FROM job_starts JOIN records USING (topic, partition_id) JOIN topic_settings USING (topic)
WHERE msg_offset >= start_offset AND msg_offset < latest_offset AND cleanup_policy = 'delete'
    AND appended_at + to_hours(retention_hours) < TIMESTAMPTZ '2025-03-15 18:00:00+00'
GROUP BY 1, 2
