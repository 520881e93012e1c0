SELECT date_trunc('hour', reported_at) AS hour_start, count(*) FILTER (state = 'RUNNING') AS started,
    count(*) FILTER (state = 'COMPLETED') AS completed, count(*) FILTER (state = 'FAILED') AS failed,
    count(*) FILTER (archive_created) AS archives_created
FROM (SELECT DISTINCT * FROM run_outcomes)
GROUP BY ALL
