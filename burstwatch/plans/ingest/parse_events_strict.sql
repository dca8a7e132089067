SELECT partition_id, msg_offset, event_type, ip, event_time, url
FROM ($decoded)
WHERE error IS NULL
