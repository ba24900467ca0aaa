WITH counted AS (
    SELECT topic, floor((epoch(appended_at) - epoch(DATE '2025-03-01')) / 3600) AS hour_no,
        count(*) AS n
    FROM records GROUP BY ALL),
hours AS (
    SELECT topic, hour_no, coalesce(n, 0) AS records,
        median(coalesce(n, 0)) OVER (PARTITION BY topic, hour_no % 24) AS usual
    FROM (SELECT topic, unnest(range(336)) AS hour_no FROM (SELECT DISTINCT topic FROM log_records))
    LEFT JOIN counted USING (topic, hour_no))
SELECT topic, to_timestamp(epoch(DATE '2025-03-01') + hour_no * 3600) AS hour_start, records, usual,
    CASE WHEN records > 3 * usual + 5 THEN 'burst'
        WHEN usual > 3 * records + 5 THEN 'drop' END AS kind
FROM hours WHERE kind IS NOT NULL
