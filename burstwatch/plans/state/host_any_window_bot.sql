SELECT ip, last_seen, count(*) FILTER (click_count >= 20) AS flagged_buckets,
    bool_or(live) AS is_bot,
    max(last_click) FILTER (live) AS detection_time
FROM (
    SELECT *, max(last_click) OVER (PARTITION BY ip) AS last_seen,
        click_count >= 20 AND last_click > last_seen - 600000 AS live
    FROM bucket_states
)
GROUP BY ip, last_seen
