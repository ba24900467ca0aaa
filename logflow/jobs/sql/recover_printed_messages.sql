WITH lines AS (
    SELECT p.*, s.topic FROM (SELECT DISTINCT * FROM printed_lines) p
    LEFT JOIN topic_settings s
        ON s.topic = split_part(line, ',', 1)[2:] AND line LIKE '(%' AND contains(line, ',')),
opened AS (
    SELECT *, max(line_no) FILTER (topic IS NOT NULL) OVER (PARTITION BY log_file ORDER BY line_no)
        AS opened_at
    FROM lines),
closed AS (
    SELECT * FROM opened WHERE opened_at IS NOT NULL
    QUALIFY line_no <= min(line_no) FILTER (suffix(line, ')'))
        OVER (PARTITION BY log_file, opened_at))
SELECT log_file, opened_at AS line_no, arg_min(job_id, closed.line_no) AS job_id,
    max(topic) AS topic, count(*) AS lines,
    string_agg(line, chr(10) ORDER BY closed.line_no)[length(max(topic)) + 3:-2] AS message
FROM closed GROUP BY log_file, opened_at
