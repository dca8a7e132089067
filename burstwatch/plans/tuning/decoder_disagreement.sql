SELECT ip, count(*) FILTER (error IS NULL) AS strict_events, count(*) AS lenient_events,
    max(strict_frame) AS strict_peak, max(lenient_frame) AS lenient_peak,
    lenient_peak >= 20 AND strict_peak < 20 AS hidden_burst
FROM (
    SELECT ip, error, count(*) FILTER (error IS NULL) OVER frame AS strict_frame,
        count(*) OVER frame AS lenient_frame
    FROM ($decoded)
    WHERE event_time IS NOT NULL
    WINDOW frame AS (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING)
)
GROUP BY ip
HAVING lenient_events > strict_events
