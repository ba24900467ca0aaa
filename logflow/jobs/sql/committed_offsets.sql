SELECT namespace, root_path, group_id, topic, partition_id, committed_offset, commit_seq,
    committed_at
FROM current_commits
