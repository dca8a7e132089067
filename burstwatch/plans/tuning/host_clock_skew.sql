SELECT ip, count(*) AS events, min(delay) AS min_delay_ms,
    quantile_disc(delay, 0.5) AS median_delay_ms,
    max(delay) AS max_delay_ms, if(median_delay_ms > 0, 'behind', 'ahead') AS direction
FROM (SELECT ip, arrived_ms - event_time AS delay FROM ($recorded))
GROUP BY ip
HAVING count(*) >= 5 AND abs(median_delay_ms) > 60000
