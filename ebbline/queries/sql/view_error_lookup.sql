WITH errors AS (
    SELECT 'live' AS error_tier, error_id, log_id FROM error_log
    UNION ALL
    SELECT 'archive', error_id, log_id FROM error_log_archv
), located AS (
    SELECT *, log_id IN (SELECT log_id FROM batch_log) AS is_live,
        log_id IN (SELECT log_id FROM batch_log_archv) AS is_archived
    FROM errors
    WHERE log_id IS NOT NULL
)
SELECT error_tier, error_id, log_id,
    CASE WHEN is_live AND is_archived THEN 'both' WHEN is_live THEN 'live'
        WHEN is_archived THEN 'archive' ELSE 'gone' END AS step_tier,
    (SELECT max(archived_at) FROM batch_log_archv a WHERE a.log_id = e.log_id) AS step_archived_at
FROM located e
