-- The rows of feed(ip, event_time, min_events, width_ms, ban_ms) with is_bot: does a burst lie in
-- the ban_ms up to the row's time?
WITH spans AS (
    SELECT later.ip, later.min_events, later.width_ms, later.ban_ms,
        earlier.event_time AS first_time, later.event_time AS last_time
    FROM (SELECT DISTINCT ip, event_time, min_events, width_ms, ban_ms FROM feed) AS later
    JOIN feed AS earlier ON earlier.ip IS NOT DISTINCT FROM later.ip
        AND earlier.min_events = later.min_events
        AND earlier.width_ms = later.width_ms
        AND earlier.ban_ms = later.ban_ms
        AND earlier.event_time BETWEEN later.event_time - later.width_ms AND later.event_time
    QUALIFY later.min_events = row_number() OVER (
        PARTITION BY later.ip, later.min_events, later.width_ms, later.ban_ms, last_time
        ORDER BY first_time DESC)
)
SELECT *, EXISTS (
    SELECT 1 FROM spans
    WHERE spans.ip IS NOT DISTINCT FROM feed.ip
        AND spans.min_events = feed.min_events
        AND spans.width_ms = feed.width_ms
        AND spans.ban_ms = feed.ban_ms
        AND first_time >= feed.event_time - feed.ban_ms
        AND last_time > feed.event_time - feed.ban_ms
        AND last_time <= feed.event_time) AS is_bot
FROM feed
