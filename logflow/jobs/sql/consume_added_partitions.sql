WITH known AS (
    SELECT DISTINCT topic, partition_id, true AS known FROM offset_polls
    WHERE polled_at < TIMESTAMPTZ '2025-03-09 00:00:00+00'),
first_runs AS (
    SELECT s.topic, s.partition_id, earliest_offset, latest_offset,
        coalesce(known, false) AS known_at_first, count(msg_offset) AS first_run,
        CASE WHEN known THEN coalesce(max(msg_offset) + 1, start_offset)
            ELSE coalesce(committed_offset, 0) END AS saved
    FROM billing_starts s LEFT JOIN known USING (topic, partition_id)
    LEFT JOIN records r ON r.topic = s.topic AND r.partition_id = s.partition_id AND known
        AND msg_offset >= start_offset AND msg_offset < latest_offset
    GROUP BY s.topic, s.partition_id, earliest_offset, latest_offset, known, start_offset,
        committed_offset)
SELECT f.topic, f.partition_id, known_at_first, first_run, count(msg_offset) AS second_run
FROM first_runs f LEFT JOIN records r ON r.topic = f.topic AND r.partition_id = f.partition_id
    AND msg_offset < latest_offset
    AND msg_offset >= CASE WHEN saved < earliest_offset THEN earliest_offset
        WHEN saved > latest_offset THEN latest_offset ELSE saved END
GROUP BY ALL
