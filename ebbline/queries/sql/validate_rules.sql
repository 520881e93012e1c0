WITH
-- include fleet_rules
SELECT policy_id, action, if(hooked, 'hook', own_result) AS result FROM fleet_rules WHERE enabled
