WITH versions AS (
    SELECT * FROM policy_history
    UNION ALL BY NAME
    SELECT *, committed_at AS valid_from, TIMESTAMP '9999-12-31' AS valid_to
    FROM policy_changes ANTI JOIN policy_history USING (policy_id)
    WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY committed_at, change_seq) = 1
)
SELECT
-- include version_columns
FROM versions
