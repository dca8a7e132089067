SELECT if(event_ms < 1708948800000, 'history', 'result') AS store, event_date, ip,
    count(*) AS events, count(*) FILTER (is_bot) AS bot_events,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ($results)
GROUP BY ALL
