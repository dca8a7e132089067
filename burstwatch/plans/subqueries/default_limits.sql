20 AS min_events, 10000 AS width_ms, 600000 AS ban_ms
