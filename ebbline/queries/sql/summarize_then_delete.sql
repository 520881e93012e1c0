SELECT started_at::DATE AS call_day, endpoint, count(*) AS calls,
    count(*) FILTER (http_status >= 500) AS failed_calls,
    count(*) FILTER (finished_at IS NULL) AS unfinished_calls, count(DISTINCT feed_id) AS feeds
FROM api_log
WHERE started_at < TIMESTAMP '2024-10-02 12:00:00'
GROUP BY ALL
