WITH hosts AS (
    SELECT string_split(ip, '.') AS octets, window_start, count(*) AS sent
    FROM ($recorded) GROUP BY ALL
)
SELECT array_to_string(octets[1:3], '.') || '.0/24' AS subnet, window_start,
    sum(sent)::BIGINT AS events, count(*) AS hosts, max(sent) AS top_host_events
FROM hosts
WHERE len(octets) = 4 AND list_has_all(range(256)::VARCHAR[], octets)
GROUP BY ALL
HAVING sum(sent) >= 20 AND max(sent) < 20
