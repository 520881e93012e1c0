WITH versions AS (
    SELECT policy_id, valid_from, changed_by, sort_order::VARCHAR AS sort_order,
        source_catalog, source_schema, source_table,
        purge_enabled::VARCHAR AS purge_enabled, archive_enabled::VARCHAR AS archive_enabled,
        archive_catalog, archive_schema, archive_table, rules_json, active::VARCHAR AS active
    FROM (SELECT DISTINCT * FROM policy_history WHERE valid_from < valid_to)
    QUALIFY count(*) OVER (PARTITION BY policy_id, valid_from) = 1
), cells AS (
    FROM versions UNPIVOT INCLUDE NULLS (
        new_value FOR column_name IN (COLUMNS(* EXCLUDE (policy_id, valid_from, changed_by))))
)
SELECT policy_id, valid_from, column_name, lag(new_value) OVER timeline AS old_value, new_value,
    changed_by
FROM cells
WINDOW timeline AS (PARTITION BY policy_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
