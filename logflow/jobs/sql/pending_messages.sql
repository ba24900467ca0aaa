SELECT topic, message FROM billing_unread WHERE msg_offset < latest_offset
