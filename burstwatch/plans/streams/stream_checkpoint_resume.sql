WITH feed AS ($recorded)
SELECT id, ip, event_time, is_bot,
    if(2000 * batch_start <= (
        SELECT min(epoch_us(arrived_at)) + max(epoch_us(arrived_at)) FROM recorded_events), 1, 2)
        AS run_no
FROM ($sliding_run)
