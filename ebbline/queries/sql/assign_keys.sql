WITH
-- include log_tiers
SELECT (SELECT max(log_id) FROM log_tiers)
        + row_number() OVER (ORDER BY created_at NULLS LAST, log_id) AS new_id,
    log_id, created_at
FROM batch_log
