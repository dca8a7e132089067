WITH feed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, event_id, user_id AS ip,
        (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 AS event_time,
        3 AS min_events, 21600000 AS width_ms, 86400000 AS ban_ms
    FROM events
    WHERE ts IS NOT NULL
)
SELECT sliding.event_id, sliding.ip AS user_id, sliding.event_time,
    sliding.is_bot AS sliding_bot, tumbling.is_bot AS tumbling_bot
FROM ($sliding_labels) AS sliding
JOIN ($tumbling_labels) AS tumbling USING (row_no)
