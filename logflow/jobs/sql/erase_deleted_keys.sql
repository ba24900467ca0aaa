WITH deletions AS (
    SELECT * FROM records WHERE topic = 'device.state' AND octet_length(msg_key) > 0
    QUALIFY msg_value IS NULL AND row_number() OVER (
        PARTITION BY msg_key ORDER BY appended_at DESC, partition_id DESC, msg_offset DESC) = 1),
marked AS (
    SELECT r.*, coalesce(r.appended_at <= d.appended_at AND NOT (r.topic = d.topic
        AND r.partition_id = d.partition_id AND r.msg_offset = d.msg_offset), false) AS is_erased
    FROM records r LEFT JOIN deletions d USING (msg_key))
SELECT topic, partition_id,
    count(*) FILTER (is_erased) AS erased,
    count(*) FILTER (NOT is_erased) AS kept,
    coalesce(sum(checksum) FILTER (NOT is_erased), 0)::BIGINT AS checksum,
    min(msg_offset) AS earliest_offset,
    max(msg_offset) + 1 AS latest_offset
FROM marked LEFT JOIN checksums USING (msg_value) GROUP BY topic, partition_id
