SELECT partition_id, msg_offset,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    epoch_ms(arrived_ms)::DATE AS arrival_date,
    hour(epoch_ms(arrived_ms))::INTEGER AS arrival_hour,
    message
FROM ($message_texts)
