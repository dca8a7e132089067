SELECT ip, click - (click % 10000 + 10000) % 10000 AS window_start,
    count(*) AS click_count, max(click) AS last_click
FROM (SELECT ip, unnest(recent_clicks) AS click FROM ($usable_states))
GROUP BY ALL
