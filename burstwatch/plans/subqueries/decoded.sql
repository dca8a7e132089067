-- Every message with its leniently read fields and the error for which strict decoding refuses it.
WITH fields AS (
    SELECT partition_id, msg_offset,
        max(field_text) FILTER (field_name = 'type') AS event_type,
        max(field_text) FILTER (field_name = 'ip') AS ip,
        max(try_cast(field_text AS BIGINT)) FILTER (
            field_name = 'event_time' AND regexp_full_match(field_text, '-?[0-9]+')) AS event_time,
        max(field_text) FILTER (field_name = 'url') AS url,
        count(*) FILTER (json_kind <> 'null') AS present,
        count(*) FILTER (json_kind = 'string' AND field_name <> 'event_time') AS strings
    FROM ($message_fields)
    WHERE field_name IN ('type', 'ip', 'event_time', 'url')
    GROUP BY ALL
)
SELECT * EXCLUDE (present, strings),
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN coalesce(present, 0) < 4 THEN 'missing_field'
        WHEN strings < 3 OR event_time IS NULL THEN 'wrong_type'
    END AS error
FROM ($message_texts) LEFT JOIN fields USING (partition_id, msg_offset)
