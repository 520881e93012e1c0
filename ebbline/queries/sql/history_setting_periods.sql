WITH intervals AS (
    SELECT DISTINCT policy_id, active, archive_enabled, purge_enabled, rules_json, valid_from, valid_to
    FROM policy_history
    WHERE valid_from < valid_to
), marked AS (
    SELECT *, valid_from > max(valid_to) OVER (
        PARTITION BY policy_id, active, archive_enabled, purge_enabled, rules_json
        ORDER BY valid_from, valid_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM intervals
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY policy_id, active, archive_enabled, purge_enabled, rules_json
        ORDER BY valid_from, valid_to) AS period
    FROM marked
)
SELECT policy_id, active, archive_enabled, purge_enabled, rules_json, min(valid_from) AS valid_from,
    strftime(max(valid_to), '%Y-%m-%d %H:%M:%S.%f') AS valid_to, count(*) AS intervals
FROM numbered
GROUP BY policy_id, active, archive_enabled, purge_enabled, rules_json, period
