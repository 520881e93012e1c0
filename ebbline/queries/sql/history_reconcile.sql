WITH open_rows AS (
    SELECT DISTINCT * FROM policy_history WHERE valid_to = TIMESTAMP '9999-12-31'
), counted AS (
    SELECT policy_id, count(*) AS versions FROM open_rows GROUP BY policy_id
), agreeing AS (
    SELECT * FROM fleet_policies INTERSECT SELECT * EXCLUDE (valid_from, valid_to) FROM open_rows
), judged AS (
    SELECT policy_id,
        CASE
            WHEN versions IS NULL THEN 'NO_OPEN_VERSION'
            WHEN p.policy_id IS NULL THEN 'ORPHAN_VERSION'
            WHEN versions > 1 THEN 'MANY_OPEN'
            WHEN p.policy_id NOT IN (SELECT policy_id FROM agreeing) THEN 'DIFFERS'
        END AS finding,
        coalesce(versions, 0) AS open_versions
    FROM fleet_policies p FULL JOIN counted USING (policy_id)
)
SELECT * FROM judged WHERE finding IS NOT NULL
