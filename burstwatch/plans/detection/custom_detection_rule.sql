WITH retained AS (
    SELECT ip, event_time FROM recorded_events
    QUALIFY event_time >= max(event_time) OVER (PARTITION BY ip) - 600000
), hosts AS (
    SELECT ip, count(*) AS click_count, max(event_time) AS last_seen, max(gap) - min(gap) AS jitter
    FROM (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap
        FROM retained
    )
    GROUP BY ip
)
SELECT ip, rule_name, click_count,
    click_count >= 20 AND (rule_name = 'volume' OR jitter <= 100) AS is_bot,
    if(is_bot, last_seen, NULL) AS detection_time
FROM (SELECT *, unnest(['volume', 'steady']) AS rule_name FROM hosts)
