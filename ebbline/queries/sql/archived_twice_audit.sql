WITH counted AS (
    SELECT * EXCLUDE (worker_name, archived_at), count(DISTINCT archived_at) AS stamps,
        count(archived_at) AS copies, min(archived_at) AS first_archived_at,
        max(archived_at) AS last_archived_at
    FROM batch_log_archv
    GROUP BY ALL
)
SELECT log_id, status, changed_at, stamps, copies, first_archived_at, last_archived_at
FROM counted
WHERE stamps > 1
