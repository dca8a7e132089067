WITH pooled AS (
    SELECT ip, event_time, true AS in_topic FROM ($decoded) WHERE error IS NULL
    UNION ALL
    SELECT ip, event_time, false FROM ($recorded)
), frames AS (
    SELECT ip,
        count(*) FILTER (in_topic) OVER frame AS from_topic,
        count(*) FILTER (NOT in_topic) OVER frame AS from_record
    FROM pooled
    WINDOW frame AS (PARTITION BY ip ORDER BY event_time RANGE 10000 PRECEDING)
)
SELECT ip, count(*) AS events, max(from_topic) AS topic_peak, max(from_record) AS recorded_peak,
    max(from_topic + from_record) AS pooled_peak,
    topic_peak < 20 AND recorded_peak < 20 AS only_pooled
FROM frames
GROUP BY ip
HAVING pooled_peak >= 20
