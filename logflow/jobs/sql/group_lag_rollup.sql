WITH lags AS (
    SELECT DISTINCT namespace, root_path, group_id, topic, partition_id,
        greatest(latest_offset - start_offset, 0) AS behind
    FROM job_starts)
SELECT CASE WHEN grouping(topic) = 0 THEN 'topic' WHEN grouping(group_id) = 0 THEN 'group'
        WHEN grouping(namespace) = 0 THEN 'namespace' ELSE 'all' END AS level,
    namespace, root_path, group_id, topic, count(*) AS partitions,
    count(*) FILTER (behind > 0) AS lagging, sum(behind)::BIGINT AS total_lag,
    max(behind) AS max_lag
FROM lags
GROUP BY GROUPING SETS (
    (namespace, root_path, group_id, topic), (namespace, root_path, group_id), (namespace), ())
HAVING count(*) > 0
