WITH
-- include log_tiers
SELECT feed_id,
    row_number() OVER (PARTITION BY feed_id ORDER BY changed_at DESC, log_id DESC)::INTEGER AS recency,
    log_id, changed_at, bool_or(tier = 'live') AS is_live, max(archived_at) AS archived_at
FROM log_tiers
WHERE feed_id IS NOT NULL AND changed_at IS NOT NULL
GROUP BY feed_id, log_id, changed_at
QUALIFY recency <= 10
