"""Query across the live and archive tiers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trunc, when

from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators import tier_reads, tiering
from ebbline.operators.rules import Policy, Rule
from ebbline.operators.tiering import Tiers
from ebbline.plans import retention
from ebbline.queries.common import MID_YEAR, load_log_tiers
from ebbline.sources.datasets import dataset_path, read_dataset, read_datasets
from ebbline.sources.warehouse import Warehouse

EVENTS_AS_OF = datetime(2024, 1, 31)
EVENTS_POLICY = Policy(archive=Rule(10, "ts"), purge=Rule(20, "ts"))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events after 10 days and purge them after 20; count remaining rows by tier and event type."""
    events_df = read_dataset(spark, data_dir, "events")
    initial_tiers = Tiers(events_df, tiering.create_empty_archive(events_df))
    unified_df = tiering.union_tiers(
        tiering.apply_policy(initial_tiers, EVENTS_POLICY, EVENTS_AS_OF)
    )
    tier = when(col(ARCHIVED_AT_COLUMN).isNull(), "live").otherwise("archive")
    return unified_df.groupBy(tier.alias("tier"), "event_type").agg(
        count("*").alias("event_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def unified_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view ``VW_batch_log`` over the batch log and its archive, and return its rows."""
    warehouse = Warehouse.scratch(spark)
    for table_name in ("batch_log", "batch_log_archv"):
        warehouse.link(table_name, dataset_path(data_dir, table_name))
    tables = warehouse.tiered("batch_log")
    warehouse.apply("create view", retention.create_view, tables)
    return tables.view.read()


def view_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load activity by month and source system over the deduplicated union of both tiers."""
    month = trunc(col("changed_at").cast("date"), "month")
    return (
        tiering.union_tiers(load_log_tiers(spark, data_dir))
        .groupBy(month.alias("log_month"), "source_system")
        .agg(
            count("*").alias("view_rows"),
            count(ARCHIVED_AT_COLUMN).alias("stamped_rows"),
            expr("count_if(status = 'Failed') AS failed_rows"),
            count_distinct("batch_id").alias("loads"),
            F.sum("amount").alias("total_amount"),
        )
    )


def view_latest_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest batch log rows for each feed across both tiers."""
    tiers = load_log_tiers(spark, data_dir)
    latest_df = tier_reads.get_latest_entries(
        tiers, "feed_id", ["changed_at", "log_id"], count=10
    )
    return latest_df.select(
        "feed_id", "recency", "log_id", "changed_at", "is_live", ARCHIVED_AT_COLUMN
    )


def view_error_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up whether the batch log row each error references is live, archived, in both tiers or missing."""
    errors_df = (
        Tiers(*read_datasets(spark, data_dir, "error_log", "error_log_archv"))
        .stacked()
        .filter("log_id IS NOT NULL")
    )
    return tier_reads.add_tier_location(
        errors_df, load_log_tiers(spark, data_dir), "log_id"
    ).selectExpr(
        "tier AS error_tier",
        "error_id",
        "log_id",
        "found_in AS step_tier",
        "found_archived_at AS step_archived_at",
    )


def live_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the live batch log as of 1 July 2024 from row timestamps, excluding purged rows."""
    return tiering.live_as_of(load_log_tiers(spark, data_dir), "created_at", MID_YEAR)


def archive_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past archive runs from archive timestamps: rows moved and time since the previous run."""
    aggregations = [
        count_distinct("batch_id").alias("loads"),
        F.min("changed_at").alias("oldest_changed_at"),
        F.max("changed_at").alias("newest_changed_at"),
    ]
    return tier_reads.summarize_archive_runs(
        read_dataset(spark, data_dir, "batch_log_archv"), aggregations
    )
