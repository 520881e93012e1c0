SELECT DISTINCT * EXCLUDE (valid_to)
FROM policy_history
WHERE valid_from <= TIMESTAMP '2024-07-01' AND valid_to > TIMESTAMP '2024-07-01'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY policy_id)
