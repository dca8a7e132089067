SELECT ip, len(recent_clicks) AS click_count, is_bot, detection_time, lifted FROM ($swept_states)
