SELECT topic, partition_id, min(msg_offset) AS earliest_offset FROM log_records GROUP BY ALL
