WITH
-- include named_policies
,
-- include request_faults
, flagged AS (
    SELECT request_id, null_value, too_long, partial_archive, bad_json,
        EXISTS (FROM named_policies p WHERE p.sort_order = r.sort_order)
            OR EXISTS (FROM named_policies p WHERE p.source = r.source) AS already_taken
    FROM request_faults r
)
SELECT *, NOT (null_value OR too_long OR partial_archive OR bad_json OR already_taken) AS accepted
FROM flagged
