SELECT midnight::DATE AS report_day, count(DISTINCT policy_id) AS known_policies,
    count(DISTINCT policy_id) FILTER (active) AS active_policies,
    count(DISTINCT policy_id) FILTER (active AND archive_enabled) AS archiving_policies,
    count(DISTINCT policy_id) FILTER (active AND purge_enabled) AS purging_policies
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS days(midnight)
LEFT JOIN policy_history ON valid_from <= midnight AND midnight < valid_to
GROUP BY midnight
