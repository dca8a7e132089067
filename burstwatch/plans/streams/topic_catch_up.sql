WITH messages AS ($decoded),
feed AS (SELECT *, arrived_ms // 10000 AS batch_start FROM messages WHERE error IS NULL)
SELECT 1 AS run_no, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS messages, count(*) FILTER (is_bot IS NULL) AS rejected,
    count(*) FILTER (is_bot) AS bot_events, count(*) FILTER (NOT is_bot) AS human_events
FROM messages LEFT JOIN ($sliding_run) USING (partition_id, msg_offset)
GROUP BY partition_id
