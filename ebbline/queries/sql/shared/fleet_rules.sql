-- One row per fleet policy and action, with the values of that action's rule.
texts AS (SELECT *, rules_json AS json_text FROM fleet_policies),
-- include json_checked
, sections AS (
    SELECT policy_id, archive_enabled, action,
        if(action = 'archive', archive_enabled, purge_enabled) AS enabled,
        json_extract(if(is_json, rules_json, '{}'), '$.' || prefix || '_DTL') AS section,
        json_extract(section, '$.' || prefix || '_IN_DAYS') AS days_node,
        json_extract(section, '$.DATE_FILTER') AS date_node,
        json_extract(section, '$.COLUMN_FILTER') AS filter_node,
        json_extract(section, '$.ARCHVL_PROC') AS hook_node
    FROM json_checked, (VALUES ('archive', 'ARCHV'), ('purge', 'PURGE')) AS actions(action, prefix)
), rule_values AS (
    SELECT *,
        try_cast(regexp_extract(days_node ->> '$', '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS days,
        if(json_type(date_node) IN ('OBJECT', 'ARRAY'), NULL, date_node ->> '$') AS date_text,
        if(json_type(filter_node) IN ('OBJECT', 'ARRAY'), NULL, filter_node ->> '$') AS filter_text,
        if(json_type(hook_node) IN ('OBJECT', 'ARRAY'), NULL, hook_node ->> '$') AS hook
    FROM sections
), fleet_rules AS (
    SELECT *,
        bool_or((action = 'archive' AND enabled AND hook <> '') IS TRUE)
            OVER (PARTITION BY policy_id) AS hooked,
        CASE
            WHEN coalesce(json_type(section), '') NOT IN ('OBJECT', 'ARRAY') THEN 'SECTION_MISSING'
            WHEN days <= 0 THEN 'DAYS_INVALID'
            WHEN days > 0 AND coalesce(date_text, '') = '' THEN 'DATE_COLUMN_MISSING'
            WHEN days > 0 AND filter_text <> '' THEN 'age_and_filter'
            WHEN days > 0 THEN 'age'
            WHEN filter_text <> '' THEN 'filter'
            ELSE 'EMPTY_RULE'
        END AS own_result
    FROM rule_values
)
