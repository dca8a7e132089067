WITH punctual AS (
    SELECT * FROM ($recorded)
    WHERE event_time BETWEEN arrived_ms - 600000 AND arrived_ms + 600000
        AND ip IS NOT NULL AND url IS NOT NULL
)
SELECT id, ip, event_time, url
FROM punctual AS click
WHERE event_type = 'click' AND NOT EXISTS (
    SELECT 1 FROM punctual AS seen
    WHERE seen.event_type = 'view' AND seen.ip = click.ip AND seen.url = click.url
        AND seen.event_time BETWEEN click.event_time - 600000 AND click.event_time)
