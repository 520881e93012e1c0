WITH accepted AS (
    SELECT DISTINCT * FROM policy_changes c
    WHERE NOT EXISTS (
        FROM policy_history h
        WHERE h.policy_id = c.policy_id
            AND (committed_at < valid_from
                OR (committed_at < valid_to AND valid_to <> TIMESTAMP '9999-12-31'))
    )
), first_changes AS (
    SELECT policy_id, min(committed_at) AS first_at FROM accepted GROUP BY policy_id
), versions AS (
    SELECT h.* REPLACE (
        if(valid_to = TIMESTAMP '9999-12-31', coalesce(first_at, valid_to), valid_to) AS valid_to)
    FROM policy_history h LEFT JOIN first_changes USING (policy_id)
    UNION ALL BY NAME
    SELECT *, committed_at AS valid_from,
        lead(committed_at, 1, TIMESTAMP '9999-12-31')
            OVER (PARTITION BY policy_id ORDER BY committed_at, change_seq) AS valid_to
    FROM accepted
    QUALIFY op <> 'DELETE'
)
SELECT
-- include version_columns
FROM versions
