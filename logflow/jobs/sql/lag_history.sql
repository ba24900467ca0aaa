SELECT namespace, root_path, group_id, topic, polled_at, count(*) AS partitions,
    sum(greatest(latest_offset - committed_offset, 0))::BIGINT AS total_lag,
    max(greatest(latest_offset - committed_offset, 0)) AS max_lag
FROM offsets_when_polled GROUP BY ALL
