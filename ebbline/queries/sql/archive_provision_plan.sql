WITH
-- include named_policies
,
-- include named_columns
, copied AS (
    SELECT DISTINCT policy_id, ordinal_position::BIGINT AS ordinal_position, column_name, data_type
    FROM named_policies JOIN named_columns ON owner = source
    WHERE active AND archive_enabled AND archive IS NOT NULL
        AND NOT EXISTS (FROM named_columns WHERE owner = archive)
        AND NOT EXISTS (FROM named_columns WHERE owner = source AND lower(column_name) = 'archived_at')
)
SELECT * FROM copied
UNION ALL
SELECT policy_id, max(ordinal_position) + 1, 'archived_at', 'timestamp_ntz'
FROM copied
GROUP BY policy_id
