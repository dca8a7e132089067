regexp_replace(md5(partition_id || ':' || msg_offset),
    '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS id
