SELECT if(logged_at < TIMESTAMP '2024-10-02 12:00:00', 'archive', 'live') AS tier, *,
    if(tier = 'archive', TIMESTAMP '2024-12-31 12:00:00', NULL) AS archived_at
FROM error_log
UNION ALL BY NAME
SELECT 'archive' AS tier, * FROM error_log_archv
