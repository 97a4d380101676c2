SELECT * EXCLUDE (modified_at) FROM daily_rows
