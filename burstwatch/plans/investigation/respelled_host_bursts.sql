WITH senders AS (
    SELECT ip, event_time, translate(trim(split_part(ip, ',', 1), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sender
    FROM ($recorded)
), frames AS (
    SELECT ip,
        CASE
            WHEN sender SIMILAR TO '[0-9.]+:[0-9]+' THEN split_part(sender, ':', 1)
            WHEN sender SIMILAR TO '\[[^\]]+\](:[0-9]+)?' THEN split_part(sender[2:], ']', 1)
            ELSE sender
        END AS host,
        count(*) OVER (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING) AS apart,
        count(*) OVER (PARTITION BY host ORDER BY event_time RANGE 10000 PRECEDING) AS together
    FROM senders
    WHERE contains(sender, '.') OR contains(sender, ':')
)
SELECT host, count(DISTINCT ip) AS spellings, count(*) AS events, max(apart) AS single_peak,
    max(together) AS pooled_peak, pooled_peak >= 20 AND single_peak < 20 AS hidden_burst
FROM frames
GROUP BY host
HAVING spellings > 1
