-- The rows of feed(event_time, batch_start) with the newest time of earlier batches and the
-- watermark.
SELECT *,
    max(event_time) OVER (ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest,
    greatest(0, newest - 600000) AS watermark_ms
FROM feed
