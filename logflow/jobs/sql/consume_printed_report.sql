WITH ends AS (
    SELECT topic, partition_id, s.start_offset, s.earliest_offset, s.latest_offset,
        greatest(s.start_offset,
            max(msg_offset + 1) FILTER (appended_at < TIMESTAMP '2025-03-12')) AS first_end,
        greatest(s.start_offset, max(msg_offset + 1)) AS second_end
    FROM billing_starts s LEFT JOIN billing_unread USING (topic, partition_id)
    GROUP BY 1, 2, 3, 4, 5),
entries (place, section, topic, partition_id, at_offset, until_offset) AS (
    SELECT 1, 'start', topic, partition_id, start_offset, NULL FROM ends
    UNION ALL
    SELECT 2, 'saved', topic, partition_id, committed_offset, NULL FROM current_commits
    WHERE (namespace, root_path, group_id) = ('mykafka', '/consumers/offsets', 'billing')
        AND topic IN ('meter.readings', 'gateway.access', 'device.state')
    UNION ALL SELECT 3, 'smallest', topic, partition_id, earliest_offset, NULL FROM ends
    UNION ALL SELECT 4, 'largest', topic, partition_id, latest_offset, NULL FROM ends
    UNION ALL SELECT 5, 'batch1', topic, partition_id, start_offset, first_end FROM ends
    UNION ALL SELECT 6, 'batch2', topic, partition_id, first_end, second_end FROM ends)
SELECT row_number() OVER (ORDER BY place, topic, partition_id) AS entry_no, * EXCLUDE (place)
FROM entries
