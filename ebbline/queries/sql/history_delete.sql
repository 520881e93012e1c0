WITH deleted AS (
    SELECT policy_id FROM fleet_policies
    WHERE NOT active AND changed_at < TIMESTAMP '2024-10-02 12:00:00'
), versions AS (
    SELECT * REPLACE (
        if(valid_to = TIMESTAMP '9999-12-31' AND policy_id IN (FROM deleted),
            TIMESTAMP '2024-12-31 12:00:00', valid_to) AS valid_to)
    FROM policy_history
)
SELECT
-- include version_columns
FROM versions
