WITH
-- include log_tiers
SELECT * EXCLUDE (tier, worker_name, archived_at), tier = 'archive' AS restored
FROM log_tiers
WHERE tier = 'live' OR archived_at >= TIMESTAMP '2024-10-01'
