SELECT topic, partition_id, max(msg_offset) + 1 AS latest_offset FROM log_records GROUP BY 1, 2
