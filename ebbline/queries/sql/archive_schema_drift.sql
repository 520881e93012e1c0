WITH
-- include named_policies
,
-- include named_columns
, typed AS (
    SELECT owner, lower(column_name) AS name, min(lower(data_type)) AS type
    FROM named_columns
    GROUP BY ALL
), paired AS (
    SELECT * FROM named_policies
    WHERE archive_enabled
        AND EXISTS (FROM typed WHERE owner = source) AND EXISTS (FROM typed WHERE owner = archive)
), compared AS (
    SELECT policy_id, source, archive, name FROM paired JOIN typed ON owner = source
    UNION SELECT policy_id, source, archive, name FROM paired JOIN typed ON owner = archive
    UNION SELECT policy_id, source, archive, 'archived_at' FROM paired
)
SELECT policy_id, c.name AS column_name,
    CASE
        WHEN c.name = 'archived_at' AND s.type IS NOT NULL THEN 'STAMP_IN_SOURCE'
        WHEN c.name = 'archived_at' THEN if(a.type IS NULL, 'STAMP_MISSING', NULL)
        WHEN a.type IS NULL THEN 'MISSING_IN_ARCHIVE'
        WHEN s.type IS NULL THEN 'ARCHIVE_ONLY'
        WHEN s.type <> a.type THEN 'TYPE_DIFFERS'
    END AS drift,
    s.type AS source_type, a.type AS archive_type
FROM compared c
LEFT JOIN typed s ON s.owner = source AND s.name = c.name
LEFT JOIN typed a ON a.owner = archive AND a.name = c.name
WHERE drift IS NOT NULL
