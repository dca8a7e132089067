WITH feed AS (
    SELECT ip, event_time, window_start, long_batch_start AS batch_start
    FROM ($recorded)
    WHERE event_time > 0
)
SELECT ip, window_start, count(*) AS click_count, max(event_time) AS last_click,
    click_count >= 20 AS is_bot
FROM ($watermarked)
WHERE window_start + 10000 > watermark_ms
    AND window_start + 10000 <= (SELECT max(event_time) FROM feed) - 600000
GROUP BY ip, window_start
