-- Both tiers of the load log, as given.
log_tiers AS (
    SELECT 'live' AS tier, * FROM batch_log
    UNION ALL BY NAME
    SELECT 'archive' AS tier, * FROM batch_log_archv
)
