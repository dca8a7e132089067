WITH stepped AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap
    FROM ($recorded)
    WHERE event_time BETWEEN arrived_ms - 600000 AND arrived_ms + 600000
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    count(*) FILTER (event_type = 'click') AS click_events
FROM (
    SELECT *, count(*) FILTER (gap > 600000) OVER (PARTITION BY ip ORDER BY event_time)
        AS session_no
    FROM stepped
)
GROUP BY ip, session_no
