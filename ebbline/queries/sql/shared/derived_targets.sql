    if(active AND archive_enabled, coalesce(archive_catalog, 'COLD_STORE'), archive_catalog)
        AS archive_catalog,
    if(active AND archive_enabled, coalesce(archive_schema, 'DBO'), archive_schema) AS archive_schema,
    if(active AND archive_enabled, source_table || '_ARCHV', archive_table) AS archive_table,
    if(active AND archive_enabled, 'MAIN.DBO.VW_' || source_table, view_name) AS view_name
