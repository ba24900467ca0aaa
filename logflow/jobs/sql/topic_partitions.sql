SELECT DISTINCT topic, partition_id FROM log_records
