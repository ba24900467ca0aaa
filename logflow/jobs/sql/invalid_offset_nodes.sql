SELECT path, group_id, topic,
    CASE WHEN partition_id IS NULL THEN 'bad_partition'
        WHEN coalesce(octet_length(node_data), 0) = 0 THEN 'no_offset'
        ELSE 'bad_offset' END AS problem
FROM leaves WHERE partition_id IS NULL OR committed_offset IS NULL
