SELECT ip, batch_start, count(*) AS events, list(event_time ORDER BY event_time) AS click_times
FROM ($recorded)
GROUP BY ALL
