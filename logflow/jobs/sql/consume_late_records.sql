WITH due AS (
    SELECT topic, partition_id, msg_offset, start_offset, CASE
        WHEN created_at < TIMESTAMPTZ '2025-03-10 00:00:00+00' THEN 1
        WHEN created_at < TIMESTAMPTZ '2025-03-13 00:00:00+00' THEN 2
        ELSE 3 END AS delivered_in
    FROM billing_unread WHERE msg_offset < latest_offset),
runs AS (
    SELECT *,
        coalesce(max(msg_offset) FILTER (delivered_in <= run_no) OVER below + 1, start_offset)
            AS expected,
        max(msg_offset) FILTER (delivered_in < run_no) OVER own AS highest_before
    FROM due, (VALUES (1), (2), (3)) AS numbers (run_no)
    WINDOW own AS (PARTITION BY run_no, topic, partition_id),
        below AS (PARTITION BY run_no, topic, partition_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT run_no, topic, partition_id,
    count(*) FILTER (delivered_in = run_no) AS delivered,
    count(*) FILTER (delivered_in = run_no AND msg_offset < highest_before) AS late,
    coalesce(max(msg_offset) FILTER (delivered_in <= run_no) + 1, start_offset) AS saved_offset,
    saved_offset - start_offset - count(*) FILTER (delivered_in <= run_no) AS unseen_offsets,
    count(*) FILTER (delivered_in <= run_no AND msg_offset > expected) AS unseen_ranges
FROM runs GROUP BY run_no, topic, partition_id, start_offset
