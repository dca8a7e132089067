SELECT id, event_type, ip, event_time, url,
    dense_rank() OVER (ORDER BY epoch_us(arrived_at) // 600000000) AS batch_no
FROM recorded_events
