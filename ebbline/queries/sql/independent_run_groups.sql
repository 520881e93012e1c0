WITH RECURSIVE
-- include named_policies
, touches AS (
    SELECT policy_id, unnest([source, if(archive_enabled, archive, NULL)]) AS touched
    FROM named_policies
    WHERE active
), linked(policy_id, other_id) AS (
    SELECT policy_id, policy_id FROM touches
    UNION
    SELECT linked.policy_id, theirs.policy_id
    FROM linked
    JOIN touches ours ON ours.policy_id = other_id
    JOIN touches theirs ON theirs.touched = ours.touched
), members AS (
    SELECT policy_id, min(other_id) AS group_id FROM linked GROUP BY policy_id
)
SELECT policy_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY sort_order, policy_id) AS group_position
FROM members JOIN fleet_policies USING (policy_id)
