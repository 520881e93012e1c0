-- The fleet's policies with their tables' identities.
named_policies AS (
    SELECT *,
        [lower(source_catalog), lower(source_schema), lower(source_table)] AS source,
        CASE WHEN (archive_catalog || archive_schema || archive_table) IS NOT NULL
            THEN [lower(archive_catalog), lower(archive_schema), lower(archive_table)]
        END AS archive
    FROM fleet_policies
)
