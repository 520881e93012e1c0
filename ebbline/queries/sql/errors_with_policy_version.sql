SELECT error_id, e.policy_id, logged_at, valid_from, rules_json
FROM (SELECT *, row_number() OVER () AS copy FROM error_log WHERE policy_id IS NOT NULL) e
LEFT JOIN policy_history h
    ON h.policy_id = e.policy_id AND valid_from <= logged_at AND logged_at < valid_to
QUALIFY row_number() OVER (PARTITION BY copy ORDER BY valid_from DESC, rules_json DESC NULLS LAST) = 1
