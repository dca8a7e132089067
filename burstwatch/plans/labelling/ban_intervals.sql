WITH bans AS (
    SELECT ip, event_time AS ban_start,
        lag(event_time, 19) OVER (PARTITION BY ip ORDER BY event_time) AS first_time,
        least(first_time + 600000, event_time + 599999) AS ban_end
    FROM ($recorded)
    QUALIFY event_time - first_time <= 10000
), marked AS (
    SELECT DISTINCT ip, ban_start, ban_end, coalesce(ban_start - 1 > max(ban_end) OVER (
        PARTITION BY ip ORDER BY ban_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
        AS opens
    FROM bans
), periods AS (
    SELECT ip, opened AS ban_start, max(ban_end) AS ban_end
    FROM (
        SELECT *, max(ban_start) FILTER (opens) OVER (PARTITION BY ip ORDER BY ban_start) AS opened
        FROM marked
    )
    GROUP BY ip, opened
)
SELECT periods.*, count(*) AS events
FROM periods
JOIN recorded_events ON recorded_events.ip IS NOT DISTINCT FROM periods.ip
    AND event_time BETWEEN ban_start AND ban_end
GROUP BY ALL
