SELECT CASE grouping(event_date, event_hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END
    AS grain,
    event_date, event_hour, count(*) AS events, count(*) FILTER (is_bot) AS bot_events,
    count(DISTINCT ip) AS hosts, count(DISTINCT ip) FILTER (is_bot) AS bot_hosts,
    bot_events / nullif(count(*), 0) AS bot_share
FROM ($results)
GROUP BY ROLLUP (event_date, event_hour)
