WITH jobs AS (SELECT *, rtrim(coalesce(topic_list, ''), ',') AS listed FROM consumer_jobs)
SELECT job_id, 'no_brokers' AS problem, '' AS detail FROM jobs WHERE coalesce(brokers, '') = ''
UNION SELECT job_id, 'no_store', '' FROM jobs WHERE coalesce(store_address, '') = ''
UNION SELECT job_id, 'no_group', '' FROM jobs WHERE coalesce(group_id, '') = ''
UNION SELECT job_id, 'no_topics', '' FROM jobs WHERE listed = ''
UNION SELECT job_id, 'unknown_topic', item
FROM (SELECT job_id, unnest(string_split(listed, ',')) AS item FROM jobs WHERE listed <> '')
WHERE item NOT IN (SELECT topic FROM partition_bounds)
