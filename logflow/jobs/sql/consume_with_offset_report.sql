SELECT topic, partition_id, s.earliest_offset, s.latest_offset, s.committed_offset AS saved_before,
    s.start_offset, count(msg_offset) AS delivered,
    coalesce(max(msg_offset) + 1, s.start_offset) AS saved_after
FROM billing_starts s LEFT JOIN billing_unread USING (topic, partition_id)
GROUP BY 1, 2, 3, 4, 5, 6
