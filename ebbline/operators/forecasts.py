"""Estimate the impact of a retention policy before it runs.

Each operator scans the large tables once and pre-aggregates them to a few counts per day or age
bucket before any shuffle. Scenarios and future runs are then computed from those counts.
"""

from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    when,
)

from ebbline.functions import clock
from ebbline.operators.rules import Policy
from ebbline.operators.tiering import Tiers, add_archive_timestamp

RETENTION_OUTCOMES = ("live", "archived", "purged")


def forecast_daily_volumes(
    tiers: Tiers,
    date_column: str,
    archive_days: int,
    purge_days: int,
    first_run: datetime,
    runs: int,
) -> DataFrame:
    """Forecast the rows archived and purged by each daily run, and the resulting size of both tiers.

    Assumes that no new rows arrive. The first run processes the entire backlog.
    """
    events = _count_tier_events(tiers, date_column, archive_days, purge_days, first_run)
    run_spine = tiers.live.sparkSession.range(0, runs, 1, 1).selectExpr(
        "'none'", "int(id)", "0L"
    )
    totals = [
        expr(f"sum(if(event = '{event}', size, 0)) AS {event}")
        for event in ("live", "archive", "moved", "purged")
    ]
    run_totals = (
        events.filter(col("run") < runs).union(run_spine).groupBy("run").agg(*totals)
    )
    # An unpartitioned window is safe here: there is one row per run, regardless of table size.
    cumulative_window = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return run_totals.select(
        date_add(lit(first_run.date()), col("run")).alias("run_day"),
        col("moved").alias("moved_rows"),
        col("purged").alias("purged_rows"),
        F.sum(expr("live - moved")).over(cumulative_window).alias("live_rows"),
        F.sum(expr("archive + moved - purged"))
        .over(cumulative_window)
        .alias("archive_rows"),
    )


def _count_tier_events(
    tiers: Tiers,
    date_column: str,
    archive_days: int,
    purge_days: int,
    first_run: datetime,
) -> DataFrame:
    """Count the rows (``size``) in each tier at ``run`` 0, and those moved or purged in each run."""
    # Align day boundaries with the run time, so all rows of one day become eligible in the same run.
    time_of_day = first_run - datetime.combine(first_run, time.min)
    day_offset = datediff(
        (col(date_column) - time_of_day).cast("date"), lit(first_run.date())
    )
    daily_counts = (
        tiers.stacked()
        .groupBy("tier", day_offset.alias("day"))
        .agg(count("*").alias("size"))
    )

    def first_eligible_run(retention_days: int) -> Column:
        return when(
            col("day").isNotNull(), greatest(col("day") + retention_days + 1, lit(0))
        )

    archive_run = when(col("tier") == "live", first_eligible_run(archive_days))
    # A live row cannot be purged before it is archived.
    purge_run = greatest(archive_run, first_eligible_run(purge_days))
    event_runs = create_map(
        col("tier"), lit(0), lit("moved"), archive_run, lit("purged"), purge_run
    )
    return daily_counts.select(explode(event_runs).alias("event", "run"), "size")


def compare_retention_periods(
    tiers: Tiers,
    date_column: str,
    archive_days: Sequence[int],
    purge_days: Sequence[int],
    as_of: datetime,
    weighed_column: str,
) -> DataFrame:
    """Count live, archived and purged rows for every pair of candidate retention periods.

    ``purged_bytes`` is the total size of the string or binary ``weighed_column`` in the purged rows.
    """
    thresholds = sorted({*archive_days, *purge_days}, reverse=True)
    exceeded_thresholds = [
        when(
            col(date_column)
            < clock.timestamp_ntz_lit(clock.subtract_days(as_of, days)),
            days,
        )
        for days in thresholds
    ]
    age_buckets = (
        tiers.stacked()
        .groupBy("tier", coalesce(*exceeded_thresholds, lit(0)).alias("older_than"))
        .agg(
            count("*").alias("size"), F.sum(octet_length(weighed_column)).alias("bytes")
        )
    )
    placeholder_bucket = tiers.live.sparkSession.sql("SELECT 'live', 0, 0L, 0L")
    scenarios_sql = ", ".join(
        f"({archive_age}, {purge_age})"
        for archive_age, purge_age in product(archive_days, purge_days)
    )
    outcome = expr(
        "CASE WHEN tier = 'live' AND older_than < archive_days THEN 'live'"
        " WHEN older_than < purge_days THEN 'archived' ELSE 'purged' END"
    )
    return (
        age_buckets.union(placeholder_bucket)
        .selectExpr(
            "*", f"inline(array({scenarios_sql})) AS (archive_days, purge_days)"
        )
        .withColumn("fate", outcome)
        .groupBy("archive_days", "purge_days")
        .agg(
            expr("sum(if(fate = 'live', size, 0)) AS live_rows"),
            expr("sum(if(fate = 'archived', size, 0)) AS archive_rows"),
            expr("sum(if(fate = 'purged', size, 0)) AS purged_rows"),
            expr("sum(if(fate = 'purged', bytes, 0)) AS purged_bytes"),
        )
    )


def estimate_retention_outcomes(
    live_df: DataFrame, policy: Policy, as_of: datetime, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate from a random sample how many rows a policy would keep live, archive and purge."""
    should_archive = policy.archive.condition(as_of) if policy.archive else lit(False)
    should_purge = policy.purge.condition(as_of) if policy.purge else lit(False)
    outcome = (
        when(
            should_archive & should_purge if policy.archive else should_purge, "purged"
        )
        .when(should_archive, "archived")
        .otherwise("live")
    )
    counts = (
        add_archive_timestamp(live_df.sample(fraction, seed), as_of)
        .select(outcome.alias("fate"))
        .agg(
            *[count_if(col("fate") == name).alias(name) for name in RETENTION_OUTCOMES]
        )
    )
    return counts.unpivot(
        [], list(RETENTION_OUTCOMES), "fate", "sampled_rows"
    ).withColumn(
        "estimated_rows", F.round(col("sampled_rows") / fraction).cast("bigint")
    )


def forecast_growth(
    df: DataFrame,
    group_columns: Sequence[str],
    date_column: str,
    start_date: date,
    training_days: int,
    forecast_days: int,
) -> DataFrame:
    """Fit a least-squares line to each group's daily row counts and sum it over the forecast period.

    Days without rows count as 0, and negative predictions are clamped to 0. The fit needs only the
    row count and the sum of day offsets, so the daily counts are never computed.
    """
    if training_days < 2 or forecast_days < 1:
        raise ValueError("a trend needs two days to learn from and one to predict")
    mean_day = (training_days - 1) / 2
    day_sum_of_squares = training_days * (training_days**2 - 1) / 12
    totals = (
        df.withColumn("_day", datediff(col(date_column).cast("date"), lit(start_date)))
        .filter(col("_day").between(0, training_days - 1))
        .groupBy(*group_columns)
        .agg(count("*").alias("training_rows"), F.sum("_day").alias("_day_sum"))
    )
    row_count = col("training_rows")
    slope = col("slope")
    forecast = aggregate(
        sequence(lit(training_days), lit(training_days + forecast_days - 1)),
        lit(0.0),
        lambda acc, day: acc + greatest(col("intercept") + slope * day, lit(0.0)),
    )
    return (
        totals.withColumn(
            "slope", (col("_day_sum") - row_count * mean_day) / day_sum_of_squares
        )
        .withColumn("intercept", row_count / training_days - slope * mean_day)
        .withColumn("forecast_rows", forecast)
        .drop("_day_sum")
    )
