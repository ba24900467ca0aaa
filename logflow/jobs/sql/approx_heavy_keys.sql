SELECT topic, key_text, count(*) AS estimated_records,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS keyed_records
FROM records WHERE key_text IS NOT NULL GROUP BY 1, 2
QUALIFY estimated_records * 50 >= keyed_records
