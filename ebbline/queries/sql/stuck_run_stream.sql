SELECT run_id, policy_id, min(reported_at) FILTER (state = 'RUNNING') AS started_at,
    min(reported_at) FILTER (state <> 'RUNNING') AS ended_at,
    CASE WHEN ended_at IS NULL THEN 'NO_END' WHEN started_at IS NULL THEN 'NO_START'
        WHEN ended_at > started_at + INTERVAL 1 HOUR THEN 'OVERRAN' END AS problem
FROM run_outcomes
WHERE state IN ('RUNNING', 'COMPLETED', 'FAILED')
GROUP BY run_id, policy_id
HAVING problem IS NOT NULL
