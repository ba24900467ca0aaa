WITH counted AS (
    SELECT topic, partition_id, earliest_offset, latest_offset, count(msg_offset) AS archived,
        count(*) FILTER (msg_offset < earliest_offset) AS expired,
        count(*) FILTER (msg_offset >= earliest_offset AND msg_offset < latest_offset) AS retained,
        count(*) FILTER (msg_offset >= earliest_offset AND msg_offset >= latest_offset) AS ahead
    FROM records FULL JOIN partition_bounds USING (topic, partition_id) GROUP BY ALL)
SELECT topic, partition_id, earliest_offset IS NOT NULL AS live, archived,
    if(live, expired, NULL) AS expired, if(live, retained, NULL) AS retained,
    if(live, ahead, NULL) AS ahead,
    if(live, greatest(latest_offset - earliest_offset, 0) - retained, NULL) AS missing
FROM counted
