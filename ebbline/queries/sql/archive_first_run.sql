SELECT
-- include flat_call_columns
    , CASE WHEN coalesce(finished_at, started_at) < TIMESTAMP '2024-10-02 12:00:00'
        THEN TIMESTAMP '2024-12-31 12:00:00' END AS archived_at
FROM api_log
