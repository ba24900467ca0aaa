WITH
byte_strings AS (
    SELECT raw FROM (SELECT msg_key AS raw FROM log_records UNION SELECT msg_value FROM log_records)
    WHERE raw IS NOT NULL),
-- Byte strings that are not valid UTF-8, cut into characters and longest ill-formed beginnings.
repaired AS (
    SELECT raw, array_to_string(list_transform(
        regexp_extract_all(hex(raw),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '') AS text
    FROM byte_strings WHERE try(decode(raw)) IS NULL),
decoded_rows AS (
    SELECT l.*,
        coalesce(k.text, try(decode(msg_key))) AS key_text,
        coalesce(v.text, try(decode(msg_value))) AS message,
        coalesce(octet_length(msg_value), 0) AS payload_bytes
    FROM log_records l
    LEFT JOIN repaired k ON k.raw = msg_key
    LEFT JOIN repaired v ON v.raw = msg_value),
records AS (
    SELECT DISTINCT *,
        '(' || topic || ',' || coalesce(message, 'null') || ')' AS line,
        DATE '1970-01-01' + floor(epoch(appended_at) / 86400)::INT AS append_day
    FROM decoded_rows),
-- CRC-32, a byte at a time. The constants are its table entries for the bytes 1, 2, 4, ... 128.
crc AS (
    SELECT raw, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(raw), '..'), lambda b: ('0x' || b)::BIGINT),
        lambda c, b: xor(c >> 8, xor(
            xor(xor((xor(c, b) & 1) * 1996959894, (xor(c, b) >> 1 & 1) * 3993919788),
                xor((xor(c, b) >> 2 & 1) * 124634137, (xor(c, b) >> 3 & 1) * 249268274)),
            xor(xor((xor(c, b) >> 4 & 1) * 498536548, (xor(c, b) >> 5 & 1) * 997073096),
                xor((xor(c, b) >> 6 & 1) * 1994146192, (xor(c, b) >> 7 & 1) * 3988292384)))),
        4294967295::BIGINT)) AS checksum
    FROM byte_strings),
checksums AS (SELECT raw AS msg_value, checksum FROM crc),
key_checksums AS (SELECT raw AS msg_key, checksum FROM crc),
commits AS (SELECT DISTINCT * FROM offset_commits),
current_commits AS (
    SELECT * FROM commits
    QUALIFY commit_seq = max(commit_seq) OVER (
        PARTITION BY namespace, root_path, group_id, topic, partition_id)),
ranges AS (SELECT DISTINCT * FROM batch_ranges),
range_records AS (
    SELECT g.*, r.* EXCLUDE (topic, partition_id)
    FROM ranges g JOIN records r USING (topic, partition_id)
    WHERE msg_offset >= from_offset AND msg_offset < until_offset),
job_topics AS (
    SELECT DISTINCT * FROM (
        SELECT job_id, namespace, root_path, group_id, reset_policy,
            unnest(string_split(topic_list, ',')) AS topic
        FROM consumer_jobs)
    WHERE topic <> ''),
-- Every job with a group, and as job -1 to -3 the billing consumers that single jobs look at.
readers AS (
    SELECT job_id, namespace, root_path, group_id, topic FROM job_topics WHERE group_id <> ''
    UNION ALL
    SELECT job_id, namespace, root_path, 'billing',
        unnest(['meter.readings', 'gateway.access', 'device.state'])
    FROM (VALUES (-1, 'mykafka', '/consumers/offsets'), (-2, 'staging', '/consumers/offsets'),
        (-3, 'mykafka', '/replay/offsets')) AS billing (job_id, namespace, root_path)),
reader_starts AS (
    SELECT *, CASE
        WHEN coalesce(committed_offset, 0) < earliest_offset THEN earliest_offset
        WHEN coalesce(committed_offset, 0) > latest_offset THEN latest_offset
        ELSE coalesce(committed_offset, 0) END AS start_offset
    FROM readers JOIN partition_bounds USING (topic)
    LEFT JOIN current_commits USING (namespace, root_path, group_id, topic, partition_id)),
job_starts AS (SELECT * FROM reader_starts WHERE job_id >= 0),
billing_starts AS (SELECT * FROM reader_starts WHERE job_id = -1),
billing_unread AS (
    SELECT * FROM records JOIN billing_starts USING (topic, partition_id)
    WHERE msg_offset >= start_offset),
leaves AS (
    SELECT path, node_data, modified_at, segments[5] AS group_id, segments[6] AS topic,
        CASE WHEN regexp_full_match(segments[7], '[+-]?[0-9]+')
            THEN try_cast(segments[7] AS INT)::BIGINT END AS partition_id,
        CASE WHEN regexp_full_match(try(decode(node_data)), '[+-]?[0-9]+')
            THEN try_cast(try(decode(node_data)) AS BIGINT) END AS committed_offset
    FROM (SELECT *, string_split(path, '/') AS segments FROM store_nodes)
    WHERE regexp_full_match(path, '/mykafka/consumers/offsets/[^/]+/[^/]+/[^/]+')),
node_offsets AS (
    SELECT * FROM leaves WHERE partition_id IS NOT NULL AND committed_offset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_id ORDER BY modified_at DESC, path DESC) = 1),
checked_requests AS (
    SELECT r.*, CASE
        WHEN request_id < max(request_id) OVER (
            PARTITION BY namespace, root_path, group_id, topic, partition_id) THEN 'superseded'
        WHEN target_offset IS NULL THEN 'no_target'
        WHEN earliest_offset IS NULL THEN 'unknown_partition'
        WHEN target_offset < earliest_offset OR target_offset > latest_offset THEN 'out_of_range'
        ELSE 'applied' END AS outcome
    FROM seek_requests r LEFT JOIN partition_bounds USING (topic, partition_id)),
polls AS (SELECT DISTINCT * FROM offset_polls WHERE latest_offset IS NOT NULL),
offsets_when_polled AS (
    SELECT namespace, root_path, group_id, topic, partition_id, polled_at, latest_offset,
        arg_max(committed_offset, commit_seq) AS committed_offset
    FROM polls JOIN commits USING (topic, partition_id)
    WHERE committed_at <= polled_at GROUP BY ALL)
