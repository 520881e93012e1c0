WITH
-- include fleet_rules
SELECT policy_id,
    a.days AS archive_days, a.date_text AS archive_date, a.filter_text AS archive_filter,
    a.hook AS archive_hook,
    p.days AS purge_days, p.date_text AS purge_date, p.filter_text AS purge_filter
FROM fleet_rules a JOIN fleet_rules p USING (policy_id)
WHERE a.action = 'archive' AND p.action = 'purge'
