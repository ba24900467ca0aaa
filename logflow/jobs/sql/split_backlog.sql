WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1) // 200
        AS chunk_no
    FROM billing_unread WHERE msg_offset < latest_offset),
chunks AS (
    SELECT topic, partition_id, chunk_no, latest_offset,
        if(chunk_no = 0, min(start_offset), min(msg_offset)) AS from_offset, count(*) AS records
    FROM placed GROUP BY 1, 2, 3, 4)
SELECT topic, partition_id, chunk_no, from_offset,
    coalesce(lead(from_offset) OVER (PARTITION BY topic, partition_id ORDER BY chunk_no),
        latest_offset) AS until_offset,
    records
FROM chunks
