-- The usable host states with expired bans lifted and empty entries dropped.
SELECT ip, recent_clicks, is_bot AND NOT lifted AS is_bot,
    if(lifted, NULL, detection_time) AS detection_time, lifted
FROM (
    SELECT *, coalesce(is_bot AND detection_time <= list_max(recent_clicks) - 600000, false)
        AS lifted
    FROM ($usable_states)
    WHERE is_bot OR len(recent_clicks) > 0
)
