SELECT topic, append_day, count(*) AS records, sum(payload_bytes)::BIGINT AS payload_bytes,
    coalesce(sum(checksum), 0)::BIGINT AS checksum
FROM records LEFT JOIN checksums USING (msg_value) GROUP BY 1, 2
