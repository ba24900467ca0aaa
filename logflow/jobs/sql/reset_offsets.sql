SELECT job_id, topic, partition_id,
    if(lower(reset_policy) = 'smallest', earliest_offset, latest_offset) AS reset_offset
FROM job_topics JOIN partition_bounds USING (topic)
WHERE lower(reset_policy) IN ('smallest', 'largest')
