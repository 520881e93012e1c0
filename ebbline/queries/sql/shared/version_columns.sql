    policy_id, source_table, active, status, rules_json, valid_from,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to
