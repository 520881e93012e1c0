WITH in_force AS (
    SELECT DISTINCT policy_id, struct_pack(archive_enabled, purge_enabled, rules_json) AS earlier
    FROM policy_history
    WHERE valid_from <= TIMESTAMP '2024-07-01' AND valid_to > TIMESTAMP '2024-07-01'
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY policy_id)
), restored AS (
    SELECT p.* REPLACE (
        earlier.archive_enabled AS archive_enabled, earlier.purge_enabled AS purge_enabled,
        earlier.rules_json AS rules_json, TIMESTAMP '2024-12-31 12:00:00' AS changed_at)
    FROM fleet_policies p
    JOIN (FROM in_force QUALIFY count(*) OVER (PARTITION BY policy_id) = 1) USING (policy_id)
    WHERE earlier IS DISTINCT FROM struct_pack(archive_enabled, purge_enabled, rules_json)
)
SELECT * FROM fleet_policies ANTI JOIN restored USING (policy_id)
UNION ALL
SELECT * REPLACE (
-- include derived_targets
)
FROM restored
