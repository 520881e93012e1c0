WITH recorded AS (
-- include recorded_statuses
)
SELECT policy_id,
    CASE WHEN r.status = 'RUNNING' THEN 'STUCK' WHEN r.last_run_at IS NULL THEN 'NEVER_RUN'
        ELSE 'OVERDUE' END AS problem,
    CASE problem WHEN 'STUCK' THEN r.changed_at WHEN 'NEVER_RUN' THEN created_at
        ELSE r.last_run_at END AS silent_since
FROM recorded r JOIN fleet_policies USING (policy_id)
WHERE r.active AND (archive_enabled OR purge_enabled) AND silent_since < TIMESTAMP '2024-12-28 12:00:00'
