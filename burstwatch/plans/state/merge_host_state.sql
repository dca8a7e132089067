WITH stored AS ($usable_states),
sent AS (SELECT ip, event_time FROM ($recorded) WHERE ip IS NOT NULL),
feed AS (
    SELECT * FROM sent
    UNION ALL
    SELECT ip, unnest(recent_clicks) FROM stored SEMI JOIN sent USING (ip)
)
SELECT *, if(ip IN (SELECT ip FROM stored), 'updated', 'inserted') AS outcome FROM ($sliding_states)
UNION ALL
SELECT ip, list_sort(recent_clicks), is_bot, detection_time, 'kept'
FROM stored ANTI JOIN sent USING (ip)
