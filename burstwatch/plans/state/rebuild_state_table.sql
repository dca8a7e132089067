WITH feed AS (SELECT ip, event_ms AS event_time FROM ($results) WHERE ip IS NOT NULL)
SELECT ip, json_object(
    'recentClicks', recent_clicks,
    'botDetection', json_object('isBot', is_bot, 'detectionTime', detection_time))::VARCHAR
    AS state_json
FROM ($sliding_states)
