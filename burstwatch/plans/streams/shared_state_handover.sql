WITH feed AS (
    SELECT ip, event_time, arrived_ms // 10000 AS batch_start,
        if(arrived_ms < 1709251200000, 20, 30) AS min_events
    FROM ($decoded) WHERE error IS NULL
), batches AS (
    SELECT ip, batch_start, min_events, count(*) AS events,
        max(max(event_time)) OVER (PARTITION BY ip ORDER BY batch_start) AS last_seen
    FROM feed
    GROUP BY ip, batch_start, min_events
), retained AS (
    SELECT batches.*, feed.event_time, count(*) OVER (
        PARTITION BY batches.ip, batches.batch_start
        ORDER BY feed.event_time RANGE 10000 PRECEDING) AS in_frame
    FROM batches
    JOIN feed ON feed.ip = batches.ip
        AND feed.batch_start <= batches.batch_start
        AND feed.event_time >= last_seen - 600000
), states AS (
    SELECT ip, batch_start, min_events, events, list(event_time ORDER BY event_time) AS times,
        max(event_time) FILTER (in_frame >= min_events AND event_time > last_seen - 600000)
            AS detected
    FROM retained
    GROUP BY ALL
)
SELECT ip, last(times ORDER BY batch_start) AS recent_clicks,
    last(detected ORDER BY batch_start) IS NOT NULL AS is_bot,
    last(detected ORDER BY batch_start) AS detection_time,
    sum(if(detected IS NOT NULL AND min_events = 20, events, 0))::BIGINT AS flagged_before,
    sum(if(detected IS NOT NULL AND min_events = 30, events, 0))::BIGINT AS flagged_after
FROM states
GROUP BY ip
