-- The catalog's columns with their table's identity.
named_columns AS (
    SELECT *, [lower(table_catalog), lower(table_schema), lower(table_name)] AS owner
    FROM catalog_columns
)
