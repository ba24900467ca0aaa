WITH placed AS (
    SELECT *,
        (row_number() OVER (own ORDER BY msg_offset) - 1) // ((count(*) OVER own + 3) // 4) + 1
        AS round_no
    FROM billing_unread WHERE msg_offset < latest_offset
    WINDOW own AS (PARTITION BY topic, partition_id)),
parts AS (
    SELECT round_no, topic, partition_id, start_offset, max(msg_offset) + 1 AS until_offset,
        count(*) AS records
    FROM placed GROUP BY 1, 2, 3, 4)
SELECT round_no::INT AS round_no, topic, partition_id,
    coalesce(lag(until_offset) OVER (PARTITION BY topic, partition_id ORDER BY round_no),
        start_offset) AS from_offset,
    until_offset, records
FROM parts
