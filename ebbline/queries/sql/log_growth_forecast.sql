WITH
-- include log_tiers
, counted AS (
    SELECT source_system, created_at::DATE - DATE '2024-07-04' AS day, count(*) AS day_rows
    FROM log_tiers
    WHERE day BETWEEN 0 AND 179
    GROUP BY ALL
), every_day AS (
    SELECT source_system, day, sum(day_rows) AS day_rows
    FROM (FROM counted UNION ALL SELECT DISTINCT source_system, unnest(range(180)), 0 FROM counted)
    GROUP BY ALL
), lines AS (
    SELECT source_system, sum(day_rows)::BIGINT AS training_rows,
        regr_slope(day_rows, day) AS slope, regr_intercept(day_rows, day) AS intercept
    FROM every_day
    GROUP BY source_system
)
SELECT *, (SELECT sum(greatest(intercept + slope * day, 0)) FROM range(180, 270) AS days(day))
    AS forecast_rows
FROM lines
