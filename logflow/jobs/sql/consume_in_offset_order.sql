SELECT topic, partition_id, msg_offset,
    row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS delivery_no, message
FROM billing_unread WHERE msg_offset < latest_offset
