WITH stored AS ($swept_states),
sent AS (SELECT ip, event_time FROM ($decoded) WHERE error IS NULL),
feed AS (
    SELECT * FROM sent
    UNION ALL
    SELECT ip, unnest(recent_clicks) FROM stored SEMI JOIN sent USING (ip)
)
SELECT ip, len(recent_clicks) AS click_count, list_max(recent_clicks) AS last_click, is_bot,
    detection_time
FROM (
    SELECT * FROM ($sliding_states)
    UNION ALL
    SELECT * EXCLUDE (lifted) FROM stored ANTI JOIN sent USING (ip)
)
