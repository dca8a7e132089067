-- The rows of feed(ip, event_time, min_events, width_ms, ban_ms) with is_bot: did a bucket hold
-- min_events by some event less than ban_ms before the row's time?
SELECT * EXCLUDE (in_bucket),
    coalesce(event_time - ban_ms < max(event_time) FILTER (in_bucket >= min_events)
        OVER (PARTITION BY ip ORDER BY event_time), false) AS is_bot
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY ip, event_time - (event_time % width_ms + width_ms) % width_ms
        ORDER BY event_time) AS in_bucket
    FROM feed
)
