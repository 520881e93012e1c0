WITH
-- include log_tiers
SELECT date_trunc('month', changed_at)::DATE AS log_month, source_system, count(*) AS view_rows,
    count(archived_at) AS stamped_rows, count(*) FILTER (status = 'Failed') AS failed_rows,
    count(DISTINCT batch_id) AS loads, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (tier, worker_name) FROM log_tiers)
GROUP BY ALL
