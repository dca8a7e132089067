SELECT ip, sum(copies)::BIGINT AS events, max(with_copies)::BIGINT AS peak_events,
    count(*) AS distinct_events, max(without_copies) AS distinct_peak,
    distinct_peak < 20 AS only_by_copies
FROM (
    SELECT ip, copies, sum(copies) OVER frame AS with_copies, count(*) OVER frame AS without_copies
    FROM (SELECT event_type, ip, event_time, url, count(*) AS copies FROM ($recorded) GROUP BY ALL)
    WINDOW frame AS (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING)
)
GROUP BY ip
HAVING peak_events >= 20
