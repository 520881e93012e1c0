WITH
-- include log_tiers
SELECT DISTINCT * EXCLUDE (tier, worker_name) FROM log_tiers
