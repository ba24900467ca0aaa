WITH positions AS (
    SELECT 'smallest' AS start_mode, topic, partition_id, earliest_offset AS start_offset
    FROM billing_starts
    UNION ALL
    SELECT 'largest', topic, partition_id, latest_offset FROM billing_starts
    UNION ALL
    SELECT 'given', topic, partition_id, target_offset
    FROM checked_requests SEMI JOIN billing_starts USING (topic, partition_id)
    WHERE (namespace, root_path, group_id) = ('mykafka', '/consumers/offsets', 'billing')
        AND outcome = 'applied')
SELECT start_mode, p.topic, p.partition_id, start_offset, count(msg_offset) AS delivered,
    coalesce(sum(checksum), 0)::BIGINT AS checksum,
    coalesce(max(msg_offset) + 1, start_offset) AS saved_after
FROM positions p
LEFT JOIN records r
    ON r.topic = p.topic AND r.partition_id = p.partition_id AND msg_offset >= start_offset
LEFT JOIN checksums USING (msg_value)
GROUP BY 1, 2, 3, 4
