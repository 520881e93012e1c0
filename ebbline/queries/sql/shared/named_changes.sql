-- The distinct changes, with the archive and view of active, archiving policies named.
named_changes AS (
    SELECT DISTINCT * REPLACE (
-- include derived_targets
    )
    FROM policy_changes
)
