-- The result table with its time in ms, its UTC date and hour, and its site.
SELECT *,
    (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000 AS event_ms,
    make_timestamp(epoch_us(event_time))::DATE AS event_date,
    hour(make_timestamp(epoch_us(event_time)))::INTEGER AS event_hour,
    nullif(translate(regexp_extract(url, '://([^/:?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS site
FROM labelled_events
