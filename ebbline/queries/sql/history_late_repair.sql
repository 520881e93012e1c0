WITH changes AS (
    SELECT DISTINCT * FROM policy_changes
), bounds AS (
    SELECT policy_id, unnest([valid_from, valid_to]) AS bound FROM policy_history
), versions AS (
    SELECT * REPLACE (coalesce((
        SELECT min(committed_at) FROM changes c
        WHERE c.policy_id = h.policy_id AND committed_at >= valid_from AND committed_at < valid_to
    ), valid_to) AS valid_to)
    FROM policy_history h
    UNION ALL BY NAME
    SELECT *, committed_at AS valid_from,
        least(
            lead(committed_at) OVER (PARTITION BY policy_id ORDER BY committed_at, change_seq),
            (SELECT min(bound) FROM bounds WHERE policy_id = c.policy_id AND bound > committed_at),
            TIMESTAMP '9999-12-31'
        ) AS valid_to
    FROM changes c
    QUALIFY op <> 'DELETE'
)
SELECT
-- include version_columns
FROM versions
