WITH marked AS (
    SELECT *, lag(appended_at) OVER (PARTITION BY key_text ORDER BY appended_at) AS previous_at,
        coalesce(appended_at > previous_at + INTERVAL 30 MINUTE, false) AS opens
    FROM records WHERE topic = 'gateway.access' AND key_text IS NOT NULL),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY key_text ORDER BY appended_at) AS session_no
    FROM marked)
SELECT key_text, min(appended_at) AS first_at, max(appended_at) AS last_at, count(*) AS records,
    sum(payload_bytes)::BIGINT AS payload_bytes
FROM numbered GROUP BY key_text, session_no
