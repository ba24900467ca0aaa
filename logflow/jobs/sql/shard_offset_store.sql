SELECT namespace, root_path, group_id, topic, partition_id,
    (('0x' || left(sha256(concat_ws(chr(0), namespace, root_path, group_id)), 8))::BIGINT % 16)::INT
        AS shard_no,
    count(*) AS commits,
    max(commit_seq) AS commit_seq,
    arg_max(committed_offset, commit_seq) AS committed_offset
FROM commits GROUP BY namespace, root_path, group_id, topic, partition_id
