SELECT * EXCLUDE (logged_at) FROM {{plans/judged_events}}
