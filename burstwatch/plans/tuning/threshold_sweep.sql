WITH grid AS (
    SELECT unnest([10, 15, 20, 30, 50]) AS min_events, width_ms
    FROM (SELECT unnest([5000, 10000, 30000])::BIGINT AS width_ms)
), feed AS (
    SELECT ip, event_time, 600000 AS ban_ms,
        unnest((SELECT list(grid) FROM grid), recursive := true)
    FROM ($recorded)
)
SELECT min_events, width_ms, count(is_bot) AS events, count(*) FILTER (is_bot) AS flagged_events,
    count(DISTINCT [ip]) FILTER (is_bot) AS flagged_hosts
FROM grid LEFT JOIN ($sliding_labels) USING (min_events, width_ms)
GROUP BY ALL
