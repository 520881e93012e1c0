WITH
-- include log_tiers
, judged AS (
    SELECT *, stage = 2 AND status = 'Processed' AS finished,
        tier = 'live' AND finished AND changed_at < TIMESTAMP '2024-10-02 12:00:00' AS moves
    FROM log_tiers
)
SELECT * EXCLUDE (finished, moves, worker_name) REPLACE (
    if(moves, 'archive', tier) AS tier,
    if(moves, TIMESTAMP '2024-12-31 12:00:00', archived_at) AS archived_at)
FROM judged
WHERE (finished AND changed_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
