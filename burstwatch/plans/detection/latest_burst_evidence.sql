WITH latest AS (
    SELECT * FROM ($burst_frames) QUALIFY anchor_time = max(anchor_time) OVER (PARTITION BY ip)
)
SELECT latest.ip, row_number() OVER (PARTITION BY latest.ip ORDER BY event_time, id) AS seq,
    id, event_time, url, anchor_time, detection_time
FROM latest
JOIN recorded_events ON recorded_events.ip IS NOT DISTINCT FROM latest.ip
    AND event_time BETWEEN anchor_time AND anchor_time + 10000
