SELECT job_id, topic, partition_id FROM job_topics JOIN partition_bounds USING (topic)
