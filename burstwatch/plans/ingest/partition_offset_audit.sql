SELECT partition_id, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (missing > 0) AS gaps,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    coalesce(max(missing), 0) AS largest_gap,
    messages / (SELECT count(*) FROM topic_messages) AS message_share
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - msg_offset - 1
        AS missing
    FROM topic_messages
)
GROUP BY partition_id
