WITH RECURSIVE
-- include named_policies
, steps AS (
    SELECT policy_id, source, archive FROM named_policies WHERE archive_enabled AND archive IS NOT NULL
), walks(policy_id, origin, target, visited) AS (
    SELECT policy_id, source, archive, [archive] FROM steps
    UNION
    SELECT walks.policy_id, origin, archive, list_append(visited, archive)
    FROM walks JOIN steps ON source = target
    WHERE NOT list_contains(visited, archive)
)
SELECT policy_id, target[1] AS target_catalog, target[2] AS target_schema, target[3] AS target_table,
    min(len(visited))::INTEGER AS hops, NOT EXISTS (FROM steps WHERE source = target) AS is_final,
    target = origin AS is_loop
FROM walks
GROUP BY policy_id, origin, target
