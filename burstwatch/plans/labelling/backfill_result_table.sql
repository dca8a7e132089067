WITH feed AS (
    SELECT *, $default_limits FROM recorded_events WHERE event_time BETWEEN 0 AND 253402300799999
)
SELECT DISTINCT id, event_type, ip, epoch_ms(event_time) AS event_time, url, is_bot,
    if(id IN (SELECT id FROM labelled_events), 'overwritten', 'inserted') AS outcome
FROM ($sliding_labels)
UNION ALL
SELECT id, event_type, ip, make_timestamp(epoch_us(event_time)), url, is_bot, 'kept'
FROM labelled_events ANTI JOIN feed USING (id)
