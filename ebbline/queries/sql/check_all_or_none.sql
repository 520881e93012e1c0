SELECT request_id, archive_catalog, archive_schema, archive_table,
    list_count([archive_catalog, archive_schema, archive_table])::INTEGER AS filled_columns
FROM policy_requests
WHERE filled_columns IN (1, 2)
