SELECT topic, partition_id, committed_offset FROM current_commits
WHERE (namespace, root_path, group_id) = ('mykafka', '/consumers/offsets', 'billing')
    AND topic IN ('meter.readings', 'gateway.access', 'device.state')
