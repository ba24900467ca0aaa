WITH RECURSIVE topics AS (SELECT topic, count(*) AS partitions FROM partition_bounds GROUP BY 1),
reads AS (
    SELECT DISTINCT (namespace, root_path, group_id) AS scope, topic
    FROM job_topics JOIN topics USING (topic) WHERE group_id <> ''),
links AS (SELECT DISTINCT a.topic, b.topic AS other FROM reads a JOIN reads b USING (scope)),
reached AS (
    SELECT topic AS origin, topic FROM topics
    UNION
    SELECT origin, other FROM reached JOIN links USING (topic)),
units AS (SELECT origin AS topic, min(topic) AS unit FROM reached GROUP BY 1),
scopes AS (
    SELECT unit, count(DISTINCT scope) AS scopes FROM reads JOIN units USING (topic) GROUP BY 1)
SELECT topic, unit, count(*) OVER (PARTITION BY unit) AS unit_topics,
    (sum(partitions) OVER (PARTITION BY unit))::BIGINT AS unit_partitions,
    coalesce(scopes, 0) AS unit_scopes
FROM units JOIN topics USING (topic) LEFT JOIN scopes USING (unit)
