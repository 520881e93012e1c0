WITH
-- include log_tiers
, fates AS (
    SELECT archive_days, purge_days, strlen(message) AS bytes,
        CASE
            WHEN tier IS NULL THEN NULL
            WHEN tier = 'live' AND (changed_at < clock - to_days(archive_days)) IS NOT TRUE THEN 'live'
            WHEN changed_at < clock - to_days(purge_days) THEN 'purged'
            ELSE 'archived'
        END AS fate
    FROM (SELECT TIMESTAMP '2024-12-31 12:00:00' AS clock),
        unnest([30, 60, 90, 180, 365]) AS a(archive_days), unnest([90, 180, 365, 730]) AS p(purge_days)
    LEFT JOIN log_tiers ON true
)
SELECT archive_days, purge_days, count(*) FILTER (fate = 'live') AS live_rows,
    count(*) FILTER (fate = 'archived') AS archive_rows,
    count(*) FILTER (fate = 'purged') AS purged_rows,
    coalesce(sum(bytes) FILTER (fate = 'purged'), 0)::BIGINT AS purged_message_bytes
FROM fates
GROUP BY ALL
