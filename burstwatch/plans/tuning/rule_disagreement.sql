WITH feed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, ip, event_time, $default_limits FROM ($recorded)
)
SELECT sliding.ip,
    count(*) FILTER (sliding.is_bot AND tumbling.is_bot) AS both_rules,
    count(*) FILTER (sliding.is_bot > tumbling.is_bot) AS sliding_only,
    count(*) FILTER (sliding.is_bot < tumbling.is_bot) AS tumbling_only,
    count(*) FILTER (NOT (sliding.is_bot OR tumbling.is_bot)) AS neither_rule
FROM ($sliding_labels) AS sliding
JOIN ($tumbling_labels) AS tumbling USING (row_no)
GROUP BY sliding.ip
HAVING sliding_only + tumbling_only > 0
