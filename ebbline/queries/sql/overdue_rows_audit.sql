WITH
-- include log_tiers
SELECT tier, source_system,
    CASE WHEN changed_at IS NULL THEN 'undated' WHEN stage = 2 AND status = 'Processed' THEN 'due'
        ELSE 'filtered_out' END AS reason,
    count(*) AS overdue_rows, count(DISTINCT feed_id) AS feeds, min(changed_at) AS oldest_changed_at
FROM log_tiers
WHERE changed_at IS NULL OR changed_at < TIMESTAMP '2024-01-01 12:00:00'
GROUP BY ALL
