WITH sizes AS (
    SELECT b.topic, b.partition_id, count(msg_offset) AS n
    FROM partition_bounds b LEFT JOIN records r
        ON r.topic = b.topic AND r.partition_id = b.partition_id
        AND msg_offset >= earliest_offset AND msg_offset < latest_offset
    GROUP BY ALL)
SELECT topic, count(*) AS partitions, count(*) FILTER (n = 0) AS empty_partitions,
    sum(n)::BIGINT AS records,
    first(partition_id ORDER BY n DESC, partition_id) AS largest_partition,
    max(n) AS largest_records, max(n) * count(*) / nullif(sum(n), 0) AS skew
FROM sizes GROUP BY 1
