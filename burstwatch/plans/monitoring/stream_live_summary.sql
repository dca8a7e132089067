WITH feed AS ($recorded)
SELECT arrived_ms // 60000 * 60000 AS minute_start, count(*) AS events,
    count(*) FILTER (is_bot) AS bot_events, count(DISTINCT [ip]) FILTER (is_bot) AS bot_hosts
FROM ($sliding_run)
GROUP BY ALL
