SELECT namespace, root_path, s.topic, s.partition_id, start_offset, count(msg_offset) AS delivered,
    coalesce(max(msg_offset) + 1, start_offset) AS saved_after
FROM reader_starts s LEFT JOIN records r
    ON r.topic = s.topic AND r.partition_id = s.partition_id AND msg_offset >= start_offset
WHERE job_id < 0 AND s.topic IN ('meter.readings', 'gateway.access')
GROUP BY 1, 2, 3, 4, 5
