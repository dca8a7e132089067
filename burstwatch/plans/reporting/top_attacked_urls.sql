WITH pages AS (
    SELECT event_date, regexp_extract(url, '^[^?#]*') AS page, count(*) AS events,
        count(*) FILTER (is_bot) AS bot_events, count(DISTINCT ip) FILTER (is_bot) AS bot_hosts
    FROM ($results)
    GROUP BY ALL
)
SELECT event_date,
    (row_number() OVER (PARTITION BY event_date ORDER BY bot_events DESC, page))::INTEGER AS place,
    page, events, bot_events, bot_hosts
FROM pages
WHERE page <> '' AND bot_events > 0
QUALIFY place <= 10
