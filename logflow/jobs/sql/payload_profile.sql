WITH row_counts AS (SELECT topic, count(*) AS n FROM log_records GROUP BY 1)
SELECT topic, count(*) AS records, max(n) - count(*) AS repeated_rows,
    count(*) FILTER (msg_key IS NULL) AS null_keys,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    count(*) FILTER (octet_length(msg_value) = 0) AS empty_values,
    count(*) FILTER (encode(message) <> msg_value) AS invalid_values,
    count(*) FILTER (contains(message, chr(10))) AS multi_line_values,
    sum(payload_bytes)::BIGINT AS total_bytes, max(payload_bytes) AS max_bytes
FROM records JOIN row_counts USING (topic) GROUP BY 1
