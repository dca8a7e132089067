SELECT ip, window_start, count(*) AS click_count, max(event_time) AS last_click,
    click_count >= 20 AS is_bot, if(is_bot, last_click, NULL) AS detection_time
FROM ($recorded)
GROUP BY ip, window_start
