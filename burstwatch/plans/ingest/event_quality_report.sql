SELECT arrived_ms // 600000 * 600000 AS window_start,
    count(*) AS events,
    count(*) - count(DISTINCT id) AS repeated_rows,
    count(*) FILTER (coalesce(ip, '') = '') AS missing_ip,
    count(*) FILTER (coalesce(event_type, '') = '') AS missing_type,
    count(*) FILTER (coalesce(url, '') = '') AS missing_url,
    count(*) FILTER (event_time IS NULL) AS missing_time,
    count(*) FILTER (event_time <= arrived_ms - 600000) AS late_events,
    count(*) FILTER (event_time > arrived_ms) AS future_events
FROM (SELECT *, epoch_us(arrived_at) // 1000 AS arrived_ms FROM recorded_events)
GROUP BY ALL
