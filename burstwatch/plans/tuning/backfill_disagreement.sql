WITH feed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, $default_limits FROM ($recorded)
)
SELECT streamed.long_batch_start AS window_start, count(*) AS events,
    count(*) FILTER (streamed.is_bot AND backfilled.is_bot) AS flagged_by_both,
    count(*) FILTER (streamed.is_bot > backfilled.is_bot) AS stream_only,
    count(*) FILTER (streamed.is_bot < backfilled.is_bot) AS backfill_only
FROM ($sliding_run) AS streamed
JOIN ($sliding_labels) AS backfilled USING (row_no)
GROUP BY streamed.long_batch_start
