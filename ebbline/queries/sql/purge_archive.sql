SELECT log_id, batch_id, feed_id, source_system, step_name, stage, status, row_count, amount,
    message, created_at, changed_at, worker_name, archived_at
FROM batch_log_archv
WHERE (archived_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
