WITH visits AS (
    SELECT topic, key_text, partition_id,
        count(*) OVER (PARTITION BY topic, key_text, partition_id) AS n,
        lag(partition_id) OVER (PARTITION BY topic, key_text
            ORDER BY appended_at, partition_id, msg_offset) AS previous
    FROM records WHERE key_text IS NOT NULL)
SELECT topic, key_text, count(DISTINCT partition_id) AS partitions, count(*) AS records,
    first(partition_id ORDER BY n DESC, partition_id) AS main_partition,
    count(*) FILTER (partition_id <> previous) AS switches
FROM visits GROUP BY 1, 2 HAVING partitions > 1
