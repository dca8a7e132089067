WITH times AS (
    SELECT partition_id, msg_offset,
        max(field_text) FILTER (field_name = 'event_time') AS written
    FROM ($message_fields)
    GROUP BY ALL
    HAVING count(*) FILTER (field_name IN ('type', 'ip', 'url') AND json_kind = 'string') = 3
), recovered AS (
    SELECT *,
        CASE
            WHEN written SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                THEN 'date'
            WHEN written SIMILAR TO '\d+\.\d+' THEN 'fraction'
        END AS time_form,
        CASE time_form
            WHEN 'date' THEN floor(epoch_us(try_cast(written AS TIMESTAMPTZ)) / 1000)::BIGINT
            WHEN 'fraction' THEN try_cast(split_part(written, '.', 1) AS BIGINT)
        END AS recovered_time
    FROM times
)
SELECT partition_id, msg_offset, event_type, ip, recovered_time AS event_time, url, time_form
FROM ($decoded)
JOIN recovered USING (partition_id, msg_offset)
WHERE recovered_time IS NOT NULL
