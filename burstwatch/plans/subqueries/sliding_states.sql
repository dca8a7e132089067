-- For feed(ip, event_time): each host's retained times and verdict.
WITH retained AS (
    SELECT ip, event_time, max(event_time) OVER (PARTITION BY ip) AS last_seen
    FROM feed
    QUALIFY event_time >= last_seen - 600000
), framed AS (
    SELECT *, count(*) OVER (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING) AS in_frame
    FROM retained
)
SELECT ip,
    list(event_time ORDER BY event_time) AS recent_clicks,
    bool_or(in_frame >= 20 AND event_time > last_seen - 600000) AS is_bot,
    max(event_time) FILTER (in_frame >= 20 AND event_time > last_seen - 600000) AS detection_time
FROM framed
GROUP BY ip
