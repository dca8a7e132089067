WITH feed AS ($recorded)
SELECT ip, batch_start, if(is_bot, 'banned', 'forgiven') AS alert, last_seen
FROM ($sliding_verdicts)
QUALIFY is_bot <> lag(is_bot, 1, false) OVER (PARTITION BY ip ORDER BY batch_start)
