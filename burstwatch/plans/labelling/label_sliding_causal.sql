WITH feed AS (SELECT *, $default_limits FROM ($recorded))
SELECT id, event_type, ip, event_time, url, is_bot FROM ($sliding_labels)
