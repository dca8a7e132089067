WITH feed AS ($recorded),
bursts AS (
    SELECT ip, min(event_time) AS burst_time
    FROM (
        SELECT ip, event_time FROM feed
        QUALIFY count(*) OVER (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING) >= 20
    )
    GROUP BY ip
), flags AS (
    SELECT ip, min(batch_start) FILTER (is_bot) + 10000 AS flagged_at
    FROM ($sliding_verdicts) GROUP BY ip
)
SELECT bursts.ip, burst_time, flagged_at, flagged_at - burst_time AS delay_ms,
    count(*) FILTER (flagged_at IS NULL OR batch_start + 10000 < flagged_at) AS passed_events
FROM bursts
JOIN flags ON flags.ip IS NOT DISTINCT FROM bursts.ip
JOIN feed ON feed.ip IS NOT DISTINCT FROM bursts.ip
GROUP BY ALL
