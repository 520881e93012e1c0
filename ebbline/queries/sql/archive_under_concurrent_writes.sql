SELECT * FROM (
    SELECT log_id, feed_id, status, changed_at,
        if(changed_at < TIMESTAMP '2024-10-02 12:00:00', TIMESTAMP '2024-12-31 12:00:00', NULL) AS archived_at
    FROM (SELECT * FROM batch_log UNION ALL BY NAME SELECT * FROM batch_log_arrivals)
    UNION ALL
    SELECT log_id, feed_id, status, changed_at, archived_at FROM batch_log_archv
) WHERE (changed_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
