SELECT job_id, batch_time, topic, partition_id, msg_offset, message FROM range_records
