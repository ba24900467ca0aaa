SELECT topic,
    to_timestamp(floor(epoch(coalesce(created_at, appended_at)) / 3600) * 3600) AS window_start,
    count(*) AS records, sum(payload_bytes)::BIGINT AS payload_bytes,
    count(*) FILTER (appended_at > created_at + INTERVAL 10 MINUTE) AS late_records
FROM records GROUP BY 1, 2
