WITH updated AS (
    SELECT * REPLACE (true AS active) FROM fleet_policies WHERE starts_with(status, 'FAILED')
), versions AS (
    SELECT * REPLACE (
        if(valid_to = TIMESTAMP '9999-12-31' AND policy_id IN (SELECT policy_id FROM updated),
            TIMESTAMP '2024-12-31 12:00:00', valid_to) AS valid_to)
    FROM policy_history
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-12-31 12:00:00' AS valid_from, TIMESTAMP '9999-12-31' AS valid_to
    FROM updated
)
SELECT
-- include version_columns
FROM versions
