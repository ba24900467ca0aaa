WITH due AS (
    SELECT job_id, piece AS line, count(*) AS expected
    FROM (SELECT job_id, unnest(string_split(line, chr(10))) AS piece FROM range_records
        WHERE task_ms IS NOT NULL AND job_id IN (SELECT job_id FROM printed_lines))
    GROUP BY ALL),
seen AS (
    SELECT job_id, line, count(*) AS n FROM (SELECT DISTINCT * FROM printed_lines) GROUP BY ALL)
SELECT job_id, line, expected, coalesce(n, 0) AS printed
FROM due LEFT JOIN seen USING (job_id, line) WHERE coalesce(n, 0) < expected
