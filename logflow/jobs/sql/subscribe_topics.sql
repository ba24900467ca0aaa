SELECT topic, partition_id, msg_offset, key_text, message FROM records
WHERE topic IN ('meter.readings', 'gateway.access', 'device.state')
