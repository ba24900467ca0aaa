SELECT topic, partition_id, min(msg_offset) AS earliest_offset,
    max(msg_offset) + 1 AS latest_offset,
    count(DISTINCT msg_offset) AS records
FROM log_records GROUP BY 1, 2
