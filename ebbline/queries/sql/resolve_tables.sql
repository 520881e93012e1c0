WITH
-- include named_policies
,
-- include named_columns
SELECT policy_id,
    EXISTS (FROM named_columns WHERE owner = source) AS source_exists,
    EXISTS (FROM named_columns WHERE owner = archive) AS archive_exists,
    EXISTS (
        FROM named_columns
        WHERE table_type = 'VIEW' AND array_to_string(owner, '.') = lower(view_name)
    ) AS view_exists
FROM named_policies
