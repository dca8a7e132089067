WITH buckets AS (
    SELECT url, window_start, count(*) AS events, count(DISTINCT ip) AS hosts
    FROM ($recorded)
    WHERE event_type = 'click' AND ip IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
)
SELECT buckets.*, coalesce(previous.hosts, 0) AS previous_hosts
FROM buckets
LEFT JOIN buckets AS previous
    ON previous.url = buckets.url AND previous.window_start = buckets.window_start - 10000
WHERE buckets.hosts >= 20 AND buckets.hosts >= 5 * previous_hosts
