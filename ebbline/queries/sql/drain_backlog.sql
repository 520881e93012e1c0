WITH RECURSIVE days AS (
    SELECT changed_at::DATE AS day, count(*) AS day_rows, row_number() OVER (ORDER BY day) AS step,
        sum(day_rows) OVER () AS backlog
    FROM batch_log_archv
    WHERE changed_at < TIMESTAMP '2024-01-01 12:00:00'
    GROUP BY day
), packed(step, round_no, taken) AS (
    SELECT step, 1, day_rows FROM days WHERE step = 1
    UNION ALL
    SELECT days.step,
        if(taken + day_rows > ceil(backlog / 4), round_no + 1, round_no),
        if(taken + day_rows > ceil(backlog / 4), day_rows, taken + day_rows)
    FROM packed JOIN days ON days.step = packed.step + 1
)
SELECT round_no, min(day) AS first_day, max(day) AS last_day, max(taken) AS purged_rows,
    (max(backlog) - sum(max(taken)) OVER (ORDER BY round_no))::BIGINT AS backlog_left
FROM packed JOIN days USING (step)
GROUP BY round_no
