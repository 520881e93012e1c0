WITH texts AS (SELECT *, body AS json_text FROM api_log),
-- include json_checked
SELECT trace_id, started_at, body FROM json_checked WHERE body IS NOT NULL AND NOT is_json
