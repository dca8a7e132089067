WITH sent AS (
    SELECT ip, window_start, count(*) AS events, max(event_time) AS latest
    FROM ($recorded) GROUP BY ALL
), merged AS (
    SELECT coalesce(sent.ip, stored.ip) AS ip,
        coalesce(sent.window_start, stored.window_start) AS window_start,
        coalesce(stored.click_count, 0) AS stored_count,
        stored_count + coalesce(events, 0) AS click_count,
        greatest(stored.last_click, latest) AS last_click
    FROM sent
    FULL JOIN bucket_states AS stored
        ON stored.ip IS NOT DISTINCT FROM sent.ip AND stored.window_start = sent.window_start
)
SELECT ip, window_start, click_count, last_click, click_count >= 20 AS is_bot,
    if(is_bot, last_click, NULL) AS detection_time, is_bot AND stored_count < 20 AS newly_flagged
FROM merged
