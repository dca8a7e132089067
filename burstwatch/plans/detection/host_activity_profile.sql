SELECT ip, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT url) AS urls, max(in_frame) AS peak_events,
    quantile_disc(gap, 0.5) AS median_gap_ms
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING) AS in_frame,
        event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap
    FROM ($recorded)
)
GROUP BY ip
