SELECT
-- include flat_call_columns
    , NULL::TIMESTAMP AS archived_at
FROM (SELECT DISTINCT * FROM api_log)
