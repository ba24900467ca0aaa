SELECT b.topic, b.partition_id, coalesce(min(msg_offset), latest_offset) AS seek_offset,
    arg_min(appended_at, msg_offset) AS found_at
FROM partition_bounds b LEFT JOIN log_records r
    ON r.topic = b.topic AND r.partition_id = b.partition_id
    AND msg_offset >= earliest_offset AND msg_offset < latest_offset
    AND appended_at >= TIMESTAMPTZ '2025-03-10 12:00:00+00'
GROUP BY b.topic, b.partition_id, latest_offset
