WITH today AS (
    SELECT event_date AS list_date, ip FROM ($results) WHERE is_bot AND ip IS NOT NULL
), yesterday AS (
    SELECT list_date + 1 AS list_date, ip FROM today
    WHERE today.list_date < (SELECT max(event_date) FROM ($results))
)
SELECT *, 'added' AS movement FROM (SELECT * FROM today EXCEPT SELECT * FROM yesterday)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM yesterday EXCEPT SELECT * FROM today)
