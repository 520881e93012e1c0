SELECT log_id, batch_id, changed_at,
    CASE
        WHEN (changed_at < TIMESTAMP '2024-10-02 12:00:00') IS NOT TRUE THEN 'live'
        WHEN batch_id IN (SELECT batch_id FROM error_log WHERE resolved_on IS NULL) THEN 'held'
        ELSE 'archived'
    END AS fate
FROM batch_log
