"""Evaluate and validate retention settings for the batch log before deleting any data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from ebbline.operators import forecasts, sketches, tiering
from ebbline.queries.common import (
    ARCHIVE_DAYS,
    AGE_POLICY,
    AS_OF,
    PURGE_DAYS,
    FINISHED_POLICY,
    load_log_tiers,
)
from ebbline.sources.datasets import read_dataset
from ebbline.sources.partitioning import period_label
from ebbline.sources.warehouse import Warehouse

CANDIDATE_ARCHIVE_DAYS = (30, 60, 90, 180, 365)
CANDIDATE_PURGE_DAYS = (90, 180, 365, 730)
TREND_DAYS = 180


def overdue_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batch log rows that are past the purge age or have a null date, by reason.

    The next run purges ``due`` rows; ``filtered_out`` and ``undated`` rows are retained indefinitely.
    """
    reason = (
        when(col("changed_at").isNull(), "undated")
        .when(FINISHED_POLICY.purge.condition(AS_OF), "due")
        .otherwise("filtered_out")
    )
    return (
        load_log_tiers(spark, data_dir)
        .stacked()
        .filter(col("changed_at").isNull() | AGE_POLICY.purge.condition(AS_OF))
        .groupBy("tier", "source_system", reason.alias("reason"))
        .agg(
            count("*").alias("overdue_rows"),
            count_distinct("feed_id").alias("feeds"),
            F.min("changed_at").alias("oldest_changed_at"),
        )
    )


def expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast archived rows, purged rows and tier sizes for each daily run over the next year."""
    tiers = load_log_tiers(spark, data_dir)
    return forecasts.forecast_daily_volumes(
        tiers, "changed_at", ARCHIVE_DAYS, PURGE_DAYS, AS_OF, runs=366
    )


def retention_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live, archived and purged row counts for 20 combinations of archive and purge ages."""
    scenarios_df = forecasts.compare_retention_periods(
        load_log_tiers(spark, data_dir),
        "changed_at",
        CANDIDATE_ARCHIVE_DAYS,
        CANDIDATE_PURGE_DAYS,
        AS_OF,
        weighed_column="message",
    )
    return scenarios_df.withColumnRenamed("purged_bytes", "purged_message_bytes")


def sampled_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many batch log rows the policy would keep, archive and purge from a 10% sample."""
    log_df = read_dataset(spark, data_dir, "batch_log")
    return forecasts.estimate_retention_outcomes(
        log_df, FINISHED_POLICY, AS_OF, fraction=0.1
    )


def log_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source system's 180-day trend and forecast its live row count 90 days ahead."""
    start_date = AS_OF.date() - timedelta(days=TREND_DAYS)
    log_df = load_log_tiers(spark, data_dir).stacked()
    return forecasts.forecast_growth(
        log_df,
        ["source_system"],
        "created_at",
        start_date,
        TREND_DAYS,
        forecast_days=ARCHIVE_DAYS,
    )


def age_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 ``changed_at`` cutoffs per tier and source system."""
    quantiles = {"cutoff_p10": 0.1, "cutoff_p50": 0.5, "cutoff_p90": 0.9}
    log_df = load_log_tiers(spark, data_dir).stacked()
    cutoffs_df = sketches.approx_quantiles(
        log_df, ["tier", "source_system"], "changed_at", quantiles
    )
    return cutoffs_df.withColumnRenamed("values", "dated_rows")


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loads and feeds, monthly and overall, from stored sketches that survive purges."""
    distinct_columns = {"loads": "batch_id", "feeds": "feed_id"}
    log_df = load_log_tiers(spark, data_dir).stacked()
    with_period_df = log_df.withColumn(
        "period", period_label(col("changed_at"), "month")
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.load(
        {
            "summaries": sketches.build_distinct_sketches(
                with_period_df, ["tier", "period"], distinct_columns
            )
        }
    )

    sketches_df = warehouse.table("summaries").read()
    monthly_df = sketches.merge_distinct_sketches(
        sketches_df, ["period"], distinct_columns
    )
    overall_df = sketches.merge_distinct_sketches(
        sketches_df, [], distinct_columns
    ).withColumn("period", lit("all"))
    return monthly_df.unionByName(overall_df).withColumnRenamed("row_count", "log_rows")


def heavy_feeds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feeds that each account for at least 1% of the rows due for archiving."""
    due_df = tiering.select(
        read_dataset(spark, data_dir, "batch_log"), AGE_POLICY.archive, AS_OF
    )
    heavy_hitters_df = sketches.find_frequent_values(due_df, "feed_id", share=0.01)
    return heavy_hitters_df.withColumnRenamed("estimated_rows", "due_rows")
