WITH judged AS (
    SELECT *, changed_at < max(changed_at) OVER (PARTITION BY feed_id) AS moves FROM batch_log
)
SELECT if(moves, 'archive', 'live') AS tier, log_id, feed_id, status, changed_at,
    if(moves, TIMESTAMP '2024-12-31 12:00:00', NULL) AS archived_at
FROM judged
UNION ALL
SELECT 'archive', log_id, feed_id, status, changed_at, archived_at FROM batch_log_archv
