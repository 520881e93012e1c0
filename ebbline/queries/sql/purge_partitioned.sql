SELECT coalesce(strftime(changed_at, '%Y-%m'), 'undated') AS log_month, count(*) AS kept_rows,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM batch_log
WHERE (changed_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
GROUP BY ALL
