WITH claims AS (
    SELECT policy_id, sort_order, unnest(['archive', 'view']) AS kind,
        lower(unnest([archive_catalog || '.' || archive_schema || '.' || archive_table, view_name]))
            AS target_name
    FROM fleet_policies
    WHERE active AND archive_enabled
)
SELECT policy_id, kind, target_name,
    count(*) OVER (PARTITION BY kind, target_name) AS sharing_policies,
    first_value(policy_id) OVER (PARTITION BY kind, target_name ORDER BY sort_order, policy_id)
        AS first_policy_id
FROM claims
WHERE target_name IS NOT NULL
QUALIFY sharing_policies > 1
