SELECT c.partition_id, c.msg_offset, count(r.msg_offset) AS replies,
    min(r.appended_at) AS replied_at
FROM (FROM records WHERE topic = 'device.commands') c
LEFT JOIN (FROM records WHERE topic = 'device.replies' AND octet_length(msg_key) > 0) r
    ON r.msg_key = c.msg_key
    AND r.appended_at BETWEEN c.appended_at AND c.appended_at + INTERVAL 10 MINUTE
GROUP BY 1, 2
