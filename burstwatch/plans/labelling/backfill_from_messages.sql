WITH messages AS ($decoded),
feed AS (SELECT ip, event_time, arrived_ms, $default_limits FROM messages WHERE error IS NULL)
SELECT arrived_ms // 3600000 * 3600000 AS hour_start, count(*) AS messages,
    count(*) FILTER (is_bot IS NULL) AS rejected,
    count(*) FILTER (NOT is_bot) AS human_events,
    count(*) FILTER (is_bot) AS bot_events,
    count(DISTINCT ip) FILTER (is_bot) AS bot_hosts
FROM (
    SELECT ip, arrived_ms, is_bot FROM ($sliding_labels)
    UNION ALL
    SELECT ip, arrived_ms, NULL FROM messages WHERE error IS NOT NULL
)
GROUP BY ALL
