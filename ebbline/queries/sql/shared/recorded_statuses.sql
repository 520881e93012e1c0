WITH reports AS (
    SELECT * FROM run_outcomes WHERE state IN ('RUNNING', 'COMPLETED', 'FAILED')
), last_reports AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY reported_at DESC, outcome_id DESC) = 1
)
SELECT p.policy_id,
    active AND p.policy_id NOT IN (SELECT policy_id FROM reports WHERE state = 'FAILED') AS active,
    CASE
        WHEN state IS NULL THEN status
        WHEN state <> 'FAILED' THEN state
        WHEN reason <> '' THEN 'FAILED - ' || reason
        ELSE 'FAILED - ' || coalesce(system_error, '')
    END AS status,
    coalesce(
        (SELECT max(reported_at) FROM reports WHERE policy_id = p.policy_id AND state <> 'RUNNING'),
        last_run_at) AS last_run_at,
    coalesce(reported_at, changed_at) AS changed_at
FROM fleet_policies p LEFT JOIN last_reports USING (policy_id)
