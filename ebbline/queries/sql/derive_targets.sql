WITH
-- include named_changes
SELECT change_seq, policy_id, archive_catalog, archive_schema, archive_table, view_name
FROM named_changes
WHERE op <> 'DELETE'
