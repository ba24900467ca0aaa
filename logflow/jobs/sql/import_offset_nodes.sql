SELECT group_id, topic, partition_id, committed_offset FROM node_offsets
WHERE group_id NOT IN (
    SELECT group_id FROM leaves WHERE partition_id IS NULL OR committed_offset IS NULL)
