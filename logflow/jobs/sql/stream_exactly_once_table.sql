SELECT topic, partition_id, msg_offset, appended_at, message FROM billing_unread
