WITH runs AS (
    SELECT DISTINCT policy_id, valid_from, epoch_us(valid_to) - epoch_us(valid_from) AS micros
    FROM policy_history r
    WHERE status = 'RUNNING' AND valid_from < valid_to AND EXISTS (
        FROM policy_history c
        WHERE c.policy_id = r.policy_id AND c.status = 'COMPLETED' AND c.valid_from = r.valid_to)
), compared AS (
    SELECT *, median(micros) OVER (PARTITION BY policy_id) AS middle FROM runs
)
SELECT policy_id, count(*) AS runs, max(middle) / 1e6 AS median_seconds,
    max(micros) / 1e6 AS max_seconds, count(*) FILTER (micros > 5 * middle) AS slow_runs
FROM compared
GROUP BY policy_id
