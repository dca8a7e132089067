WITH placed AS (
    SELECT ip, event_time // 300000 * 300000 - unnest([0, 300000]) AS window_start
    FROM ($recorded)
    WHERE event_time BETWEEN arrived_ms - 600000 AND arrived_ms + 600000
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, ip NULLS LAST))::INTEGER
        AS place,
    ip, count(*) AS events
FROM placed
GROUP BY window_start, ip
QUALIFY place <= 10
