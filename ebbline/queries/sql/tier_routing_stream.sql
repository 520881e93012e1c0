WITH judged AS (
    SELECT *, stage = 2 AND status = 'Processed' AS finished,
        finished AND changed_at < TIMESTAMP '2024-10-02 12:00:00' AS moves
    FROM batch_log
)
SELECT if(moves, 'archive', 'live') AS tier, log_id, batch_id, stage, status, changed_at,
    if(moves, TIMESTAMP '2024-12-31 12:00:00', NULL) AS archived_at
FROM judged
WHERE (finished AND changed_at < TIMESTAMP '2024-01-01 12:00:00') IS NOT TRUE
