WITH reports AS (
    SELECT * FROM (SELECT DISTINCT * FROM run_outcomes) JOIN fleet_policies USING (policy_id)
)
SELECT outcome_id, 'created' AS kind, policy_id, reported_at,
    'MAIN - Add code in Git for object created by system' AS subject,
    archive_catalog || '.' || archive_schema || '.' || archive_table AS table_name,
    if(view_created, view_name, NULL) AS view_name, 'High' AS priority
FROM reports
WHERE archive_created
UNION ALL
SELECT outcome_id, 'failed', policy_id, reported_at,
    'MAIN - Log archival or purge failed for table ' || source_table,
    source_catalog || '.' || source_schema || '.' || source_table, NULL, 'High'
FROM reports
WHERE state = 'FAILED'
