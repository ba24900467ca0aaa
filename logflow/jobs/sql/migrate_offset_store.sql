WITH compared AS (
    SELECT group_id, topic, partition_id, n.committed_offset AS node_offset,
        c.committed_offset AS table_offset,
        coalesce(committed_at IS NULL OR modified_at > committed_at, false) AS node_wins
    FROM node_offsets n
    FULL JOIN (FROM current_commits
        WHERE namespace = 'mykafka' AND root_path = '/consumers/offsets') c
        USING (group_id, topic, partition_id))
SELECT group_id, topic, partition_id, if(node_wins, node_offset, table_offset) AS committed_offset,
    if(node_wins, 'node', 'table') AS origin
FROM compared
