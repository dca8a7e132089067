SELECT partition_id, msg_offset, message AS original_message, error
FROM ($decoded)
WHERE error IS NOT NULL
