WITH first_run AS (
    SELECT * FROM billing_unread WHERE appended_at < TIMESTAMPTZ '2025-03-11 00:00:00+00'),
saves AS (
    SELECT topic, partition_id, s.earliest_offset, s.latest_offset,
        coalesce(max(msg_offset) + 1, s.start_offset) AS saved
    FROM billing_starts s LEFT JOIN first_run USING (topic, partition_id)
    GROUP BY topic, partition_id, s.earliest_offset, s.latest_offset, s.start_offset),
restarts AS (
    SELECT *, CASE WHEN saved < earliest_offset THEN earliest_offset
        WHEN saved > latest_offset THEN latest_offset ELSE saved END AS restart_offset
    FROM saves),
second_run AS (
    SELECT * FROM records JOIN restarts USING (topic, partition_id)
    WHERE msg_offset >= restart_offset)
SELECT topic, partition_id, s.saved AS saved_after_failure,
    count(msg_offset) AS delivered_after_restart,
    coalesce(max(msg_offset) + 1, s.restart_offset) AS saved_at_end
FROM restarts s LEFT JOIN second_run USING (topic, partition_id)
GROUP BY topic, partition_id, s.saved, s.restart_offset
