WITH RECURSIVE attacks AS (
    SELECT ip, url FROM labelled_events
    WHERE is_bot AND ip IS NOT NULL AND url <> ''
    GROUP BY ALL
    HAVING count(*) >= 5
), reached(ip, partner) AS (
    SELECT ip, ip FROM attacks
    UNION
    SELECT reached.ip, theirs.ip
    FROM reached
    JOIN attacks AS ours ON ours.ip = reached.partner
    JOIN attacks AS theirs ON theirs.url = ours.url
), members AS (
    SELECT ip, min(partner) AS ring_id FROM reached GROUP BY ip
)
SELECT DISTINCT ip, ring_id,
    count(DISTINCT ip) OVER (PARTITION BY ring_id) AS ring_hosts,
    count(DISTINCT url) OVER (PARTITION BY ring_id) AS ring_urls
FROM members JOIN attacks USING (ip)
