SELECT id, event_type, ip, event_time, url,
    max(event_time) OVER (PARTITION BY ip) - event_time AS age_ms
FROM recorded_events
QUALIFY age_ms <= 600000
