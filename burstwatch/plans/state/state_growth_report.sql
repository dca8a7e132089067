WITH feed AS (
    SELECT ip, event_time, arrived_ms // 60000 * 60000 AS minute_start FROM ($recorded)
), seen AS (
    SELECT minutes.minute_start, ip, event_time, feed.minute_start = minutes.minute_start AS is_new,
        max(event_time) OVER (PARTITION BY minutes.minute_start, ip) AS clock,
        max(event_time) OVER (PARTITION BY minutes.minute_start) AS newest
    FROM (SELECT DISTINCT minute_start FROM feed) AS minutes
    JOIN feed ON feed.minute_start <= minutes.minute_start
), hosts AS (
    SELECT minute_start, ip, newest - clock > 1200000 AS is_idle, bool_or(is_new) AS is_sending,
        count(*) FILTER (event_time >= clock - 600000) AS times
    FROM seen
    GROUP BY ALL
)
SELECT minute_start, count(*) AS known_hosts, count(*) FILTER (is_sending) AS sending_hosts,
    sum(times)::BIGINT AS stored_times, max(times) AS longest_list,
    count(*) FILTER (is_idle) AS idle_hosts, sum(if(is_idle, times, 0))::BIGINT AS idle_times
FROM hosts
GROUP BY minute_start
