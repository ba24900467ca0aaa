SELECT job_id, s.topic, count(msg_offset) AS records,
    coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes, min(appended_at) AS oldest_at
FROM job_starts s LEFT JOIN records r ON r.topic = s.topic AND r.partition_id = s.partition_id
    AND msg_offset >= start_offset AND msg_offset < latest_offset
GROUP BY 1, 2
