-- For feed(ip, event_time, batch_start): each host's clock and sliding verdict after each batch.
WITH clocks AS (
    SELECT ip, batch_start, max(max(event_time)) OVER (PARTITION BY ip ORDER BY batch_start)
        AS last_seen
    FROM feed
    GROUP BY ip, batch_start
), retained AS (
    SELECT clocks.*, feed.event_time, count(*) OVER (
        PARTITION BY clocks.ip, clocks.batch_start
        ORDER BY feed.event_time RANGE 10000 PRECEDING) AS in_frame
    FROM clocks
    JOIN feed ON feed.ip IS NOT DISTINCT FROM clocks.ip
        AND feed.batch_start <= clocks.batch_start
        AND feed.event_time >= last_seen - 600000
)
SELECT ip, batch_start, last_seen,
    bool_or(in_frame >= 20 AND event_time > last_seen - 600000) AS is_bot
FROM retained
GROUP BY ALL
