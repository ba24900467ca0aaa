SELECT topic,
    if(topic IN (SELECT topic FROM topic_settings), 'folder', 'quarantine') AS destination,
    count(*) AS records, count(DISTINCT partition_id) AS partitions,
    coalesce(sum(checksum), 0)::BIGINT AS checksum
FROM records LEFT JOIN checksums USING (msg_value) GROUP BY 1, 2
