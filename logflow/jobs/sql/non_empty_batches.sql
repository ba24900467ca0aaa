SELECT to_timestamp(floor(epoch(appended_at) / 5) * 5 + 5) AS batch_time, count(*) AS records,
    count(DISTINCT (topic, partition_id)) AS partitions, sum(payload_bytes)::BIGINT AS payload_bytes
FROM records WHERE topic IN ('meter.readings', 'gateway.access', 'device.state')
GROUP BY 1
