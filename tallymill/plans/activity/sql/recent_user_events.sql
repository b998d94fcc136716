SELECT * EXCLUDE (event_count) FROM @recent_events_all_users WHERE user_id = 1234
