WITH feed AS ($recorded)
SELECT id, ip, event_time, batch_start, watermark_ms
FROM ($watermarked)
WHERE event_time <= watermark_ms
