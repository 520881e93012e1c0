WITH RECURSIVE
-- include fleet_rules
, peeled(policy_id, action, outside) AS (
    SELECT policy_id, action, regexp_replace(filter_text, '''[^'']*''', ' ', 'g')
    FROM fleet_rules
    WHERE days > 0
    UNION
    SELECT policy_id, action, regexp_replace(outside, '\([^()]*(\)|$)', ' ', 'g') FROM peeled
), found AS (
    SELECT policy_id, action, 'DAYS_IGNORED' AS hazard
    FROM fleet_rules WHERE json_type(days_node) <> 'NULL' AND days IS NULL
    UNION ALL
    SELECT policy_id, action, 'FILTER_IGNORED'
    FROM fleet_rules WHERE json_type(filter_node) IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT policy_id, action, 'BARE_OR'
    FROM peeled WHERE NOT contains(outside, '(') AND regexp_matches(outside, '(?i)\bor\b')
    UNION ALL
    SELECT policy_id, action, 'EMPTY_HOOK' FROM fleet_rules WHERE action = 'archive' AND hook = ''
    UNION ALL
    SELECT policy_id, action, 'PURGE_SKIPPED' FROM fleet_rules WHERE action = 'purge' AND hooked
    UNION ALL
    SELECT policy_id, p.action, 'NEVER_KEPT'
    FROM fleet_rules a JOIN fleet_rules p USING (policy_id)
    WHERE a.action = 'archive' AND a.enabled AND p.action = 'purge' AND p.days BETWEEN 1 AND a.days
)
SELECT policy_id, action, hazard FROM found JOIN fleet_rules USING (policy_id, action) WHERE enabled
