-- The recorded events that have a time, with their arrival in ms, their batches and their bucket.
SELECT *,
    epoch_us(arrived_at) // 1000 AS arrived_ms,
    arrived_ms // 10000 * 10000 AS batch_start,
    arrived_ms // 600000 * 600000 AS long_batch_start,
    event_time - (event_time % 10000 + 10000) % 10000 AS window_start
FROM recorded_events
WHERE event_time IS NOT NULL
