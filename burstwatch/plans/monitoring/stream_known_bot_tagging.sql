SELECT id, ip, event_time, stored.is_bot IS NOT NULL AS known_host, stored.is_bot IS TRUE AS is_bot,
    (stored.is_bot AND event_time >= detection_time AND event_time < detection_time + 600000)
        IS TRUE
        AS ban_active
FROM recorded_events
LEFT JOIN ($usable_states) AS stored USING (ip)
