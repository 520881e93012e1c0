-- The requests with the constraints that each breaks on its own.
texts AS (SELECT *, rules_json AS json_text FROM policy_requests),
-- include json_checked
, request_faults AS (
    SELECT *,
        [lower(source_catalog), lower(source_schema), lower(source_table)] AS source,
        sort_order IS NULL OR source_catalog IS NULL OR source_schema IS NULL
            OR source_table IS NULL OR purge_enabled IS NULL OR archive_enabled IS NULL
            OR created_by IS NULL AS null_value,
        (greatest(length(source_catalog), length(source_schema),
                length(archive_catalog), length(archive_schema)) > 128
            OR greatest(length(source_table), length(archive_table)) > 500) IS TRUE AS too_long,
        list_count([archive_catalog, archive_schema, archive_table]) IN (1, 2) AS partial_archive,
        rules_json IS NOT NULL AND NOT is_json AS bad_json
    FROM json_checked
)
