WITH
-- include named_policies
,
-- include named_columns
,
-- include fleet_rules
, objects AS (
    SELECT owner, list(lower(column_name)) AS names FROM named_columns GROUP BY owner
), broken AS (
    SELECT policy_id, action FROM fleet_rules
    WHERE enabled AND own_result NOT IN ('age', 'filter', 'age_and_filter')
)
SELECT policy_id,
    CASE
        WHEN s.owner IS NULL THEN 'SOURCE_MISSING'
        WHEN policy_id IN (SELECT policy_id FROM fleet_rules WHERE hooked) THEN 'HOOK'
        WHEN policy_id IN (SELECT policy_id FROM broken WHERE action = 'archive')
            THEN 'ARCHIVE_RULE_INVALID'
        WHEN archive_enabled AND (
            list_contains(s.names, 'archived_at')
            OR NOT list_has_all(a.names, list_append(s.names, 'archived_at'))
        ) THEN 'SCHEMA_MISMATCH'
        WHEN policy_id IN (SELECT policy_id FROM broken) THEN 'PURGE_RULE_INVALID'
        ELSE 'READY'
    END AS verdict
FROM named_policies
LEFT JOIN objects s ON s.owner = source
LEFT JOIN objects a ON a.owner = archive
WHERE active
