-- The admitted rows of feed(ip, event_time, batch_start) with their host's clock and tumbling
-- verdict.
WITH admitted AS (
    SELECT * FROM ($watermarked) WHERE event_time > watermark_ms
), buckets AS (
    SELECT senders.ip, senders.batch_start, count(*) AS events, max(event_time) AS last_click
    FROM (SELECT DISTINCT ip, batch_start FROM admitted) AS senders
    JOIN admitted
        ON admitted.ip IS NOT DISTINCT FROM senders.ip AND admitted.batch_start <= senders.batch_start
    GROUP BY senders.ip, senders.batch_start, event_time // 10000
), verdicts AS (
    SELECT ip, batch_start, max(last_click) AS last_seen,
        coalesce(max(last_click) FILTER (events >= 20) > last_seen - 600000, false) AS is_bot
    FROM buckets
    GROUP BY ip, batch_start
)
SELECT admitted.*, last_seen, is_bot
FROM admitted
JOIN verdicts
    ON verdicts.ip IS NOT DISTINCT FROM admitted.ip AND verdicts.batch_start = admitted.batch_start
