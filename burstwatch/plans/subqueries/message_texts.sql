-- Every message as text. A payload that isn't UTF-8 is cut into its longest well-formed starts of
-- characters, and each piece that is incomplete becomes U+FFFD.
SELECT partition_id, msg_offset, arrived_at,
    epoch_us(arrived_at) // 1000 AS arrived_ms,
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-F]|D.)(?:[89AB].)?'
            || '|(?:E0[AB].|ED[89].|E[1-CEF][89AB].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS message,
    -- json_valid also accepts trailing commas, NaN and Infinity.
    coalesce(json_valid(message) AND regexp_matches(message, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(message, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i:nan|inf)'), false)
        AS is_object
FROM topic_messages
