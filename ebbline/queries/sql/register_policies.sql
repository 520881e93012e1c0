WITH
-- include named_policies
,
-- include request_faults
, checked AS (
    SELECT *, CASE WHEN null_value THEN 'NULL_VALUE' WHEN too_long THEN 'TOO_LONG'
        WHEN partial_archive THEN 'PARTIAL_ARCHIVE' WHEN bad_json THEN 'BAD_JSON' END AS fault
    FROM request_faults
), judged AS (
    SELECT *, coalesce(fault, if(
        sort_order IN (SELECT sort_order FROM named_policies)
            OR source IN (SELECT source FROM named_policies)
            OR request_id > min(request_id) OVER (PARTITION BY fault, sort_order)
            OR request_id > min(request_id) OVER (PARTITION BY fault, source),
        'DUPLICATE', 'ACCEPTED')) AS verdict
    FROM checked
), used_keys AS (
    SELECT policy_id FROM fleet_policies UNION ALL SELECT policy_id FROM policy_history
)
SELECT request_id, verdict,
    (SELECT coalesce(max(policy_id), 0) FROM used_keys) + row_number() OVER (ORDER BY request_id)
        AS policy_id,
    'NOT RUN' AS status, TIMESTAMP '2024-12-31 12:00:00' AS created_at,
    if(archive_enabled, source_table || '_ARCHV', archive_table) AS archive_table,
    if(archive_enabled, 'MAIN.DBO.VW_' || source_table, NULL) AS view_name
FROM judged
WHERE verdict = 'ACCEPTED'
UNION ALL BY NAME
SELECT request_id, verdict FROM judged WHERE verdict <> 'ACCEPTED'
