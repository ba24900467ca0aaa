WITH drops AS (
    SELECT topic, partition_id, polled_at,
        lag(latest_offset) OVER (PARTITION BY topic, partition_id ORDER BY polled_at)
            AS previous_latest,
        latest_offset, previous_latest - latest_offset AS lost_offsets
    FROM polls QUALIFY lost_offsets > 0)
SELECT d.*, count(*) FILTER (committed_offset > d.latest_offset) AS scopes_ahead
FROM drops d LEFT JOIN offsets_when_polled USING (topic, partition_id, polled_at)
GROUP BY ALL
