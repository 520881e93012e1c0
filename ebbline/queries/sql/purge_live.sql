SELECT * FROM error_log WHERE (logged_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
