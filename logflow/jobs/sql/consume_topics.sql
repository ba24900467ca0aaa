SELECT topic, line FROM billing_unread
