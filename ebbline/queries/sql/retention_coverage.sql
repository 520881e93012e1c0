WITH
-- include named_policies
,
-- include named_columns
SELECT owner[1] AS table_catalog, owner[2] AS table_schema, owner[3] AS table_name,
    CASE
        WHEN EXISTS (
            FROM named_policies WHERE source = owner AND active AND (archive_enabled OR purge_enabled)
        ) THEN 'managed'
        WHEN EXISTS (
            FROM named_policies WHERE archive = owner AND active AND archive_enabled AND purge_enabled
        ) THEN 'purged_archive'
        WHEN EXISTS (FROM named_policies WHERE source = owner) THEN 'lapsed'
        WHEN EXISTS (FROM named_policies WHERE archive = owner) THEN 'kept_archive'
        WHEN ends_with(owner[3], '_archv') THEN 'orphan_archive'
        ELSE 'unmanaged'
    END AS coverage
FROM (SELECT DISTINCT owner FROM named_columns WHERE table_type = 'BASE TABLE')
