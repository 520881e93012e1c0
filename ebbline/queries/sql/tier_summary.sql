SELECT if(ts < TIMESTAMP '2024-01-21', 'archive', 'live') AS tier, event_type,
    count(*) AS event_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM events)
WHERE (ts < TIMESTAMP '2024-01-11') IS NOT TRUE
GROUP BY ALL
