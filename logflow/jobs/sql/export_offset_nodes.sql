SELECT '/' || namespace || root_path || '/' || group_id || '/' || topic || '/' || partition_id
        AS path,
    committed_offset::VARCHAR AS node_data
FROM current_commits
