SELECT trace_id, feed_id, endpoint, http_status, started_at, finished_at,
    len(tags)::INTEGER AS tag_count
FROM api_log
WHERE (endpoint = '/health' OR http_status = 304 OR list_contains(tags, 'probe')) IS NOT TRUE
