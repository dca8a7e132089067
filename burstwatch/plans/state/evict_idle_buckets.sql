SELECT ip, window_start, click_count, last_click,
    CASE
        WHEN click_count >= 20 AND last_click > last_seen - 600000 THEN 'ban'
        WHEN window_start + 10000 > watermark_ms THEN 'open'
        WHEN last_click = last_seen THEN 'clock'
    END AS reason
FROM (
    SELECT *, max(last_click) OVER (PARTITION BY ip) AS last_seen,
        max(last_click) OVER () - 600000 AS watermark_ms
    FROM bucket_states
)
WHERE watermark_ms <= last_seen + 600000 AND reason IS NOT NULL
