-- The rows of feed(ip, event_time, batch_start) with the sliding verdict of their host and batch.
SELECT feed.*, verdicts.is_bot
FROM feed
JOIN ($sliding_verdicts) AS verdicts
    ON verdicts.ip IS NOT DISTINCT FROM feed.ip AND verdicts.batch_start = feed.batch_start
