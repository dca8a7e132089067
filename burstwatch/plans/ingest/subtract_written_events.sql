SELECT *, count(*) AS missing_copies
FROM (
    SELECT event_type, ip, event_time, url FROM recorded_events
    EXCEPT ALL
    SELECT event_type, ip, event_ms, url FROM ($results)
)
GROUP BY ALL
