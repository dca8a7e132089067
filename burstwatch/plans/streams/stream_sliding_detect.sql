WITH feed AS (
    SELECT *, arrived_ms // 10000 AS batch_start FROM ($decoded) WHERE error IS NULL
)
SELECT partition_id, msg_offset, $message_id, event_type, ip, event_time, url, is_bot
FROM ($sliding_run)
