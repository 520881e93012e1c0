WITH
-- include named_changes
SELECT policy_id, change_seq, committed_at, source_table, active, archive_enabled, rules_json,
    archive_table
FROM named_changes
QUALIFY op <> 'DELETE'
    AND row_number() OVER (PARTITION BY policy_id ORDER BY committed_at DESC, change_seq DESC) = 1
