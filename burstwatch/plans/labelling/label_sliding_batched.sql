WITH feed AS ($recorded)
SELECT id, event_type, ip, event_time, url, batch_start, is_bot FROM ($sliding_run)
