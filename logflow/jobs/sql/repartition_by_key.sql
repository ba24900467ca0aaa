WITH placed AS (
    SELECT *, (coalesce(checksum, partition_id) & 31)::INT AS new_partition
    FROM records LEFT JOIN key_checksums USING (msg_key) WHERE topic = 'meter.readings')
SELECT partition_id, msg_offset, new_partition,
    row_number()
        OVER (PARTITION BY new_partition ORDER BY appended_at, partition_id, msg_offset) - 1
        AS new_offset
FROM placed
