WITH lasting AS (
    SELECT * FROM policy_history WHERE valid_from < valid_to
), failures AS (
    SELECT policy_id, valid_from, (
        SELECT min(a.valid_from) FROM lasting a
        WHERE a.policy_id = f.policy_id AND a.active AND a.valid_from > f.valid_from
    ) AS resumed_at
    FROM lasting f
    WHERE NOT active AND starts_with(status, 'FAILED')
)
SELECT policy_id, min(valid_from) AS failed_at, resumed_at,
    greatest(epoch_us(coalesce(resumed_at, TIMESTAMP '2024-12-31 12:00:00')) - epoch_us(failed_at), 0)
        / 3.6e9 AS hours_off
FROM failures
GROUP BY policy_id, resumed_at
