WITH versions AS (
    SELECT *, committed_at AS valid_from,
        lead(committed_at, 1, TIMESTAMP '9999-12-31')
            OVER (PARTITION BY policy_id ORDER BY committed_at, change_seq) AS valid_to
    FROM (SELECT DISTINCT * FROM policy_changes)
)
SELECT change_seq,
-- include version_columns
FROM versions
WHERE op <> 'DELETE'
