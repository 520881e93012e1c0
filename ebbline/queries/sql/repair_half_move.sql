WITH
-- include log_tiers
, counted AS (
    SELECT * EXCLUDE (tier, worker_name, archived_at),
        count(*) FILTER (tier = 'live') AS live_copies,
        count(*) FILTER (tier = 'archive') AS archive_copies
    FROM log_tiers
    GROUP BY ALL
)
SELECT log_id, status, changed_at, live_copies, archive_copies,
    least(live_copies, archive_copies) AS removed
FROM counted
WHERE removed > 0
