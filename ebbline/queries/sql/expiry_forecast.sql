WITH
-- include log_tiers
, totals AS (
    SELECT run_at,
        (SELECT count(*) FROM batch_log WHERE changed_at < run_at - INTERVAL 90 DAY) AS moved,
        (SELECT count(*) FROM log_tiers WHERE changed_at < run_at - INTERVAL 365 DAY) AS purged
    FROM generate_series(
        TIMESTAMP '2024-12-31 12:00:00', TIMESTAMP '2025-12-31 12:00:00', INTERVAL 1 DAY
    ) AS runs(run_at)
)
SELECT run_at::DATE AS run_day,
    moved - lag(moved, 1, 0) OVER (ORDER BY run_at) AS moved_rows,
    purged - lag(purged, 1, 0) OVER (ORDER BY run_at) AS purged_rows,
    (SELECT count(*) FROM batch_log) - moved AS live_rows,
    (SELECT count(*) FROM batch_log_archv) + moved - purged AS archive_rows
FROM totals
