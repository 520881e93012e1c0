WITH
-- include log_tiers
, judged AS (
    SELECT *, tier = 'live' AND changed_at < TIMESTAMP '2024-10-02 12:00:00.750' AS moves
    FROM log_tiers
)
SELECT * EXCLUDE (moves) REPLACE (
    if(moves, 'archive', tier) AS tier,
    if(moves, TIMESTAMP '2024-12-31 12:00:00', archived_at) AS archived_at)
FROM judged
