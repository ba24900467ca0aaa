SELECT job_id, topic, partition_id, start_offset FROM job_starts
