WITH limits(column_name, required, longest) AS (
    VALUES ('sort_order', true, NULL), ('purge_enabled', true, NULL),
        ('archive_enabled', true, NULL), ('created_by', true, NULL),
        ('source_catalog', true, 128), ('source_schema', true, 128), ('source_table', true, 500),
        ('archive_catalog', false, 128), ('archive_schema', false, 128),
        ('archive_table', false, 500)
), cells AS (
    FROM (SELECT request_id, COLUMNS(* EXCLUDE (request_id))::VARCHAR FROM policy_requests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (request_id))))
)
SELECT request_id, column_name, if(cell IS NULL, 'NULL_VALUE', 'TOO_LONG') AS violation,
    length(cell)::INTEGER AS actual_length
FROM cells JOIN limits USING (column_name)
WHERE (required AND cell IS NULL) OR length(cell) > longest
