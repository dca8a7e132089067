WITH grid AS (
    SELECT unnest([60000, 300000, 600000, 3600000, 86400000])::BIGINT AS ban_ms
), feed AS (
    SELECT ip, event_ms AS event_time, 20 AS min_events, 10000 AS width_ms,
        unnest((SELECT list(ban_ms) FROM grid)) AS ban_ms
    FROM ($results)
), times AS (
    SELECT ban_ms, is_bot, count(*) AS events,
        lag(is_bot, 1, false) OVER (PARTITION BY ban_ms, ip ORDER BY event_time) AS was_bot
    FROM ($sliding_labels)
    GROUP BY ban_ms, ip, event_time, is_bot
)
SELECT ban_ms, coalesce(sum(events) FILTER (is_bot), 0)::BIGINT AS flagged_events,
    count(*) FILTER (is_bot AND NOT was_bot) AS bans
FROM grid LEFT JOIN times USING (ban_ms)
GROUP BY ban_ms
