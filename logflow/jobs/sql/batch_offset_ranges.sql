WITH cells AS (
    SELECT batch_day, s.topic, s.partition_id, s.start_offset, max(msg_offset) + 1 AS end_offset,
        count(msg_offset) AS records
    FROM (SELECT *, unnest((SELECT list(DISTINCT append_day) FROM billing_unread)) AS batch_day
        FROM billing_starts) s
    LEFT JOIN billing_unread r
        ON r.topic = s.topic AND r.partition_id = s.partition_id AND append_day = batch_day
    GROUP BY ALL),
ends AS (
    SELECT *, greatest(start_offset,
        max(end_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_day)) AS until_offset
    FROM cells)
SELECT batch_day, topic, partition_id,
    coalesce(lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY batch_day),
        start_offset) AS from_offset,
    until_offset, records
FROM ends
