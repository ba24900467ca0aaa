SELECT topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1 AS gap_from,
    msg_offset AS gap_until, gap_until - gap_from AS missing,
    coalesce(cleanup_policy = 'compact', false) AS compacted
FROM records LEFT JOIN topic_settings USING (topic)
QUALIFY missing > 0
