SELECT topic, partition_id, start_offset AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS records, sum(payload_bytes)::BIGINT AS payload_bytes,
    coalesce(sum(checksum), 0)::BIGINT AS checksum
FROM billing_unread LEFT JOIN checksums USING (msg_value)
GROUP BY 1, 2, 3
