SELECT id, json_object('type', event_type, 'ip', ip, 'event_time', event_time, 'url', url)::VARCHAR
    AS message
FROM recorded_events
