WITH compared AS (
    SELECT *, valid_from < valid_to AS lasting,
        max(valid_to) OVER (
            PARTITION BY policy_id, valid_from < valid_to ORDER BY valid_from, valid_to
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM (SELECT DISTINCT policy_id, valid_from, valid_to FROM policy_history)
)
SELECT policy_id,
    count(*) FILTER (valid_to = TIMESTAMP '9999-12-31') AS open_intervals,
    count(*) FILTER (valid_to < valid_from) AS reversed_intervals,
    count(*) FILTER (lasting AND valid_from < covered_to) AS overlap_count,
    count(*) FILTER (lasting AND valid_from > covered_to) AS gap_count
FROM compared
GROUP BY policy_id
HAVING open_intervals > 1 OR reversed_intervals > 0 OR overlap_count > 0 OR gap_count > 0
