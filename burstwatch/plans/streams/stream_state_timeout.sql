WITH feed AS (SELECT ip, event_time, long_batch_start AS batch_start FROM ($recorded))
SELECT ip, max(last_seen) AS last_seen, arg_max(is_bot, batch_start) AS is_bot
FROM ($tumbling_run)
GROUP BY ip
HAVING max(event_time) >= (SELECT max(event_time) FROM feed) - 1200000
