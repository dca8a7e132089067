WITH feed AS (SELECT * REPLACE (0 AS batch_start) FROM ($recorded))
SELECT id, event_type, ip, event_time, url, is_bot FROM ($sliding_run)
