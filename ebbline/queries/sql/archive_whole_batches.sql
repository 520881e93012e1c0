SELECT batch_id, count(*) AS log_rows,
    (SELECT count(*) FROM error_log WHERE error_log.batch_id = batch_log.batch_id) AS error_rows,
    max(changed_at) AS last_changed_at, TIMESTAMP '2024-12-31 12:00:00' AS archived_at
FROM batch_log
WHERE batch_id IS NOT NULL
GROUP BY batch_id
HAVING count(*) = count(*) FILTER (changed_at < TIMESTAMP '2024-10-02 12:00:00')
