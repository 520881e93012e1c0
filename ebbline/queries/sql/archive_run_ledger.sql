SELECT archived_at, count(*) AS moved_rows, count(DISTINCT batch_id) AS loads,
    min(changed_at) AS oldest_changed_at, max(changed_at) AS newest_changed_at,
    (epoch_us(archived_at) - epoch_us(lag(archived_at) OVER (ORDER BY archived_at))) / 3.6e9
        AS hours_since_previous,
    sum(count(*)) OVER (ORDER BY archived_at)::BIGINT AS total_rows
FROM batch_log_archv
WHERE archived_at IS NOT NULL
GROUP BY archived_at
