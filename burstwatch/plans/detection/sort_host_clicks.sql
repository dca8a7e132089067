SELECT ip, event_time, id, row_number() OVER (PARTITION BY ip ORDER BY event_time, id) AS seq
FROM ($recorded)
