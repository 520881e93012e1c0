WITH everyone AS (
    SELECT request_id, sort_order, source_catalog, source_schema, source_table FROM policy_requests
    UNION ALL
    SELECT NULL, sort_order, source_catalog, source_schema, source_table FROM fleet_policies
), key_values AS (
    SELECT request_id, 'sort_order' AS key_name, [sort_order::VARCHAR] AS key_value FROM everyone
    UNION ALL
    SELECT request_id, 'source_name',
        [lower(source_catalog), lower(source_schema), lower(source_table)]
    FROM everyone
)
SELECT request_id, key_name, count(request_id) OVER alike AS request_rows,
    count(*) OVER alike - count(request_id) OVER alike AS stored_rows
FROM key_values
WINDOW alike AS (PARTITION BY key_name, key_value)
QUALIFY request_id IS NOT NULL AND count(*) OVER alike > 1
