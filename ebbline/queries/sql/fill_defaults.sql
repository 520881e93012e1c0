SELECT request_id, sort_order, source_catalog, source_schema, source_table, purge_enabled,
    archive_enabled, archive_catalog, archive_schema, archive_table, NULL::VARCHAR AS view_name,
    rules_json, true AS active, 'NOT RUN' AS status, NULL::TIMESTAMP AS last_run_at,
    TIMESTAMP '2024-12-31 12:00:00' AS created_at, created_by,
    TIMESTAMP '2024-12-31 12:00:00' AS changed_at, 99999999::BIGINT AS changed_by
FROM policy_requests
