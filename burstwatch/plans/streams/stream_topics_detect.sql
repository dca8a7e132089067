WITH feed AS (
    SELECT *, 'topic_messages' AS topic, arrived_ms // 10000 AS batch_start
    FROM ($decoded) WHERE error IS NULL
)
SELECT topic, partition_id, msg_offset,
    regexp_replace(md5(concat_ws(':', topic, partition_id, msg_offset)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS id,
    event_type, ip, event_time, url, is_bot
FROM ($sliding_run)
