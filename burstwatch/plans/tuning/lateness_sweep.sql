WITH feed AS ($recorded),
grid AS (SELECT unnest([10000, 60000, 300000, 600000, 1800000])::BIGINT AS lateness_ms),
buckets AS (
    SELECT lateness_ms, count(*) AS events,
        count(*) FILTER (event_time > greatest(0, newest - lateness_ms)) AS admitted
    FROM (SELECT *, unnest((SELECT list(lateness_ms) FROM grid)) AS lateness_ms FROM ($watermarked))
    GROUP BY lateness_ms, ip, window_start
)
SELECT lateness_ms,
    coalesce(sum(admitted), 0)::BIGINT AS admitted_events,
    coalesce(sum(events - admitted), 0)::BIGINT AS dropped_events,
    count(*) FILTER (admitted >= 20) AS kept_buckets,
    count(*) FILTER (admitted < 20 AND events >= 20) AS lost_buckets
FROM grid LEFT JOIN buckets USING (lateness_ms)
GROUP BY lateness_ms
