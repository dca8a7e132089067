WITH feed AS (
    SELECT *, arrived_ms // 600000 AS batch_start
    FROM ($decoded) WHERE event_time <= 253402300799999
)
SELECT partition_id, msg_offset, $message_id, event_type, ip, epoch_ms(event_time) AS event_time,
    url, is_bot
FROM ($tumbling_run)
