SELECT job_id, batch_time, topic, partition_id, previous_until, from_offset,
    if(from_offset < previous_until, 'replayed', 'skipped') AS kind,
    abs(from_offset - previous_until) AS offsets, run_no <> previous_run AS after_restart
FROM (
    SELECT *, lag(until_offset) OVER own AS previous_until, lag(run_no) OVER own AS previous_run
    FROM ranges WINDOW own AS (PARTITION BY job_id, topic, partition_id ORDER BY batch_time))
WHERE from_offset <> previous_until
