WITH stored AS ($usable_states),
feed AS (SELECT ip, unnest(recent_clicks) AS event_time FROM stored)
SELECT ip,
    CASE
        WHEN stored.is_bot IS NULL THEN 'corrupt'
        WHEN expected.is_bot IS NULL THEN 'empty'
        WHEN expected.is_bot > stored.is_bot THEN 'missed_ban'
        WHEN expected.is_bot < stored.is_bot THEN 'false_ban'
        WHEN expected.detection_time IS DISTINCT FROM stored.detection_time THEN 'wrong_time'
        WHEN len(expected.recent_clicks) < len(stored.recent_clicks) THEN 'untrimmed'
    END AS finding,
    stored.detection_time AS stored_time, expected.detection_time AS expected_time
FROM host_states
LEFT JOIN stored USING (ip)
LEFT JOIN ($sliding_states) AS expected USING (ip)
WHERE finding IS NOT NULL
