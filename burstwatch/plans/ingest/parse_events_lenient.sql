SELECT partition_id, msg_offset, event_type, ip, event_time, url,
    epoch_ms(CASE WHEN event_time BETWEEN -62135596800000 AND 253402300799999 THEN event_time END)
        AS event_ts
FROM ($decoded)
WHERE is_object
