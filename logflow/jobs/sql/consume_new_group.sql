SELECT b.topic, b.partition_id, count(msg_offset) AS delivered,
    coalesce(sum(payload_bytes), 0)::BIGINT AS payload_bytes,
    coalesce(max(msg_offset) + 1, earliest_offset) AS saved_offset
FROM partition_bounds b LEFT JOIN records r
    ON r.topic = b.topic AND r.partition_id = b.partition_id AND msg_offset >= earliest_offset
GROUP BY b.topic, b.partition_id, earliest_offset
