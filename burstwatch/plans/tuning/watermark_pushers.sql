WITH feed AS ($recorded),
pushers AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY event_time ORDER BY arrived_at, ip NULLS FIRST) = 1
)
SELECT pushers.ip, max(pushers.event_time - pushers.arrived_ms) AS max_lead_ms,
    count(*) AS dropped_events, count(DISTINCT [victims.ip]) AS hosts_hit
FROM ($watermarked) AS victims
JOIN pushers ON pushers.event_time = victims.newest
WHERE victims.event_time <= watermark_ms AND victims.event_time > victims.arrived_ms - 600000
GROUP BY pushers.ip
