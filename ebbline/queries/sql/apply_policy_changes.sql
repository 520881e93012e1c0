WITH
-- include named_changes
, last_changes AS (
    SELECT * FROM named_changes
    WHERE committed_at >= TIMESTAMP '2024-12-24'
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY committed_at DESC, change_seq DESC) = 1
)
SELECT * FROM fleet_policies ANTI JOIN last_changes USING (policy_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_seq, committed_at, op) FROM last_changes WHERE op <> 'DELETE'
