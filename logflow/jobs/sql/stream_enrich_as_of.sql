WITH updates AS (
    SELECT * FROM records WHERE topic = 'device.state' AND msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_key, appended_at ORDER BY partition_id DESC, msg_offset DESC) = 1)
SELECT r.partition_id, r.msg_offset,
    CASE WHEN u.msg_offset IS NULL THEN 'unknown' WHEN u.msg_value IS NULL THEN 'deleted'
        ELSE 'found' END AS status,
    u.appended_at AS state_at, u.message AS state
FROM (SELECT * FROM records WHERE topic = 'meter.readings') r
ASOF LEFT JOIN updates u ON r.msg_key = u.msg_key AND r.appended_at >= u.appended_at
