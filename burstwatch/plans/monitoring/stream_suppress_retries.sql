WITH copies AS (
    SELECT *, count(*) AS repeats FROM recorded_events GROUP BY ALL
), silences AS (
    SELECT *, epoch_us(arrived_at) - lag(epoch_us(arrived_at))
        OVER (PARTITION BY event_type, ip, event_time, url ORDER BY arrived_at, id) AS silence_us
    FROM copies
), runs AS (
    SELECT *, count(*) FILTER (coalesce(silence_us > 600000000, true))
        OVER (PARTITION BY event_type, ip, event_time, url ORDER BY arrived_at, id) AS run
    FROM silences
)
SELECT first(id ORDER BY arrived_at, id) AS id, event_type, ip, event_time, url,
    min(arrived_at) AS arrived_at, sum(repeats)::BIGINT - 1 AS suppressed
FROM runs
GROUP BY event_type, ip, event_time, url, run
