WITH days AS (
    SELECT ip, event_date, count(*) AS bot_events,
        event_date - (dense_rank() OVER (PARTITION BY ip ORDER BY event_date))::INTEGER AS streak
    FROM ($results)
    WHERE is_bot AND ip IS NOT NULL
    GROUP BY ip, event_date
)
SELECT ip, count(*) AS flagged_days, min(event_date) AS first_date, max(event_date) AS last_date,
    max(streak_days) AS longest_streak, sum(bot_events)::BIGINT AS bot_events
FROM (SELECT *, count(*) OVER (PARTITION BY ip, streak) AS streak_days FROM days)
GROUP BY ip
HAVING count(*) >= 2
