WITH feed AS (
    SELECT id, ip, event_ms AS event_time, make_timestamp(epoch_us(event_time)) AS stored_time,
        is_bot AS old_is_bot, $default_limits
    FROM ($results)
)
SELECT id, ip, stored_time AS event_time, old_is_bot, is_bot AS new_is_bot
FROM ($sliding_labels)
WHERE is_bot <> old_is_bot
