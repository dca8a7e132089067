SELECT field_name, json_kind, count(*) AS messages,
    make_timestamp(epoch_us(min(arrived_at))) AS first_seen,
    make_timestamp(epoch_us(max(arrived_at))) AS last_seen,
    field_name IN ('type', 'ip', 'event_time', 'url') AS known
FROM ($message_fields)
GROUP BY field_name, json_kind
