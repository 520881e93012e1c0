WITH
-- include log_tiers
, runs(run_at) AS (
    VALUES (TIMESTAMP '2024-12-31 12:00:00'), (TIMESTAMP '2025-01-31 12:00:00'),
        (TIMESTAMP '2025-02-28 12:00:00'), (TIMESTAMP '2025-03-31 12:00:00')
), judged AS (
    SELECT *, (
        SELECT min(run_at) FROM runs WHERE tier = 'live' AND changed_at < run_at - INTERVAL 90 DAY
    ) AS moved_at
    FROM log_tiers
)
SELECT if(moved_at IS NULL, tier, 'archive') AS tier, log_id, feed_id, status, changed_at,
    coalesce(moved_at, archived_at) AS archived_at
FROM judged
WHERE (changed_at < TIMESTAMP '2025-03-31 12:00:00' - INTERVAL 365 DAY) IS NOT TRUE
