-- For each distinct time of a recorded host, its events in the 10 seconds from then on.
SELECT anchors.ip, anchor_time, count(*) AS frame_events, max(event_time) AS frame_end
FROM (SELECT DISTINCT ip, event_time AS anchor_time FROM recorded_events) AS anchors
JOIN recorded_events ON recorded_events.ip IS NOT DISTINCT FROM anchors.ip
    AND event_time BETWEEN anchor_time AND anchor_time + 10000
GROUP BY ALL
