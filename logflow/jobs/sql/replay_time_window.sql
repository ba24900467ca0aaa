WITH spans AS (
    SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) AS high FROM log_records
    WHERE topic IN ('meter.readings', 'gateway.access', 'device.state')
        AND appended_at >= TIMESTAMPTZ '2025-03-04 06:00:00+00'
        AND appended_at < TIMESTAMPTZ '2025-03-06 18:00:00+00'
    GROUP BY ALL)
SELECT topic, partition_id, msg_offset, message FROM records JOIN spans USING (topic, partition_id)
WHERE msg_offset BETWEEN low AND high
