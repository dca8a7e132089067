-- The entries of the host state table that fit its layout, decoded.
SELECT ip,
    try_cast(entry -> 'recentClicks' AS BIGINT[]) AS recent_clicks,
    try_cast(entry ->> '$.botDetection.isBot' AS BOOLEAN) AS is_bot,
    try_cast(entry ->> '$.botDetection.detectionTime' AS BIGINT) AS detection_time
FROM (SELECT ip, try_cast(state_json AS JSON) AS entry FROM host_states)
WHERE json_type(entry, '$.recentClicks') = 'ARRAY'
    AND list_has_all(['BIGINT', 'UBIGINT'], json_type(entry, '$.recentClicks[*]'))
    AND list_count(recent_clicks) = len(recent_clicks)
    AND json_type(entry, '$.botDetection.isBot') = 'BOOLEAN'
    AND coalesce(json_type(entry, '$.botDetection.detectionTime'), 'NULL')
        IN if(detection_time IS NULL, ['NULL'], ['BIGINT', 'UBIGINT'])
