-- The top-level fields of the messages that are JSON objects. Of a repeated name the last counts.
SELECT partition_id, msg_offset, arrived_at,
    field.key AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(field.type)
    END AS json_kind,
    json_extract_string(field.value, '$') AS field_text
FROM (SELECT * REPLACE (if(is_object, message, '{}') AS message) FROM ($message_texts)),
    LATERAL json_each(message) AS field
QUALIFY row_number()
    OVER (PARTITION BY partition_id, msg_offset, field.key ORDER BY field.id DESC) = 1
