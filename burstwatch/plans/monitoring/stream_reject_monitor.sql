SELECT arrived_ms // 60000 * 60000 AS minute_start, count(*) AS messages, count(error) AS rejected,
    rejected / messages AS reject_share, 10 * rejected > messages AS alarm
FROM ($decoded)
GROUP BY minute_start
