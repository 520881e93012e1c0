WITH
-- include log_tiers
SELECT DISTINCT * EXCLUDE (tier, worker_name, archived_at)
FROM log_tiers
WHERE created_at <= TIMESTAMP '2024-07-01' AND (tier = 'live' OR archived_at > TIMESTAMP '2024-07-01')
