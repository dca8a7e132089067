WITH feed AS (
    SELECT *, arrived_ms // 10000 AS batch_start FROM ($decoded) WHERE error IS NULL
    UNION ALL BY NAME
    SELECT ip, unnest(recent_clicks) AS event_time, -1 AS batch_start FROM ($usable_states)
)
SELECT partition_id, msg_offset, $message_id, event_type, ip, event_time, url, is_bot
FROM ($sliding_run)
WHERE msg_offset IS NOT NULL
