SELECT row_number() OVER (ORDER BY sort_order, policy_id) AS run_position,
    policy_id, sort_order, source_catalog, source_schema, source_table, purge_enabled,
    archive_enabled, archive_catalog, archive_schema, archive_table, rules_json
FROM fleet_policies
WHERE active
