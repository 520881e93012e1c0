WITH open_rows AS (
    SELECT DISTINCT * FROM policy_history WHERE valid_to = TIMESTAMP '9999-12-31'
), agreeing AS (
    SELECT * FROM fleet_policies
    INTERSECT
    SELECT * EXCLUDE (valid_from, valid_to) FROM open_rows
    QUALIFY count(*) OVER (PARTITION BY policy_id) = 1
), versions AS (
    SELECT * REPLACE (
        if(valid_to = TIMESTAMP '9999-12-31' AND policy_id NOT IN (SELECT policy_id FROM agreeing),
            TIMESTAMP '2024-12-31 12:00:00', valid_to) AS valid_to)
    FROM policy_history
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-12-31 12:00:00' AS valid_from, TIMESTAMP '9999-12-31' AS valid_to
    FROM fleet_policies ANTI JOIN agreeing USING (policy_id)
)
SELECT
-- include version_columns
FROM versions
