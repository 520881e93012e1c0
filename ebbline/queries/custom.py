"""Archival jobs that need more than an age threshold and a filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.rules import Rule
from ebbline.plans import related, retention
from ebbline.plans.hooks import Hooks, keep_latest
from ebbline.plans.runner import RetentionRun
from ebbline.queries.common import (
    ARCHIVE_DAYS,
    AGE_POLICY,
    AS_OF,
    PURGE_DAYS,
    create_store_with_policy,
    create_scratch_warehouse,
)
from ebbline.sources.datasets import read_dataset


def custom_archiver(spark: SparkSession, folder: str) -> DataFrame:
    """Run a policy whose hook archives all but each feed's latest load steps; return both tiers.

    The hook overrides the policy's purge rule, so no rows are purged.
    """
    warehouse = create_scratch_warehouse(spark, folder, "batch_log", "batch_log_archv")
    rules = {
        "ARCHV_DTL": {"ARCHVL_PROC": "latest_per_feed"},
        "PURGE_DTL": {"PURGE_IN_DAYS": PURGE_DAYS, "DATE_FILTER": "changed_at"},
    }
    hooks = Hooks()
    hooks.register("latest_per_feed", keep_latest(["feed_id"], "changed_at"))
    RetentionRun(
        create_store_with_policy(warehouse, "batch_log", rules), "custom", hooks
    ).run(AS_OF)
    tiers_df = retention.read_tiers(warehouse.tiered("batch_log")).stacked()
    return tiers_df.select(
        "tier", "log_id", "feed_id", "status", "changed_at", ARCHIVED_AT_COLUMN
    )


def archive_with_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Archive old load steps unless their batch has an unresolved error; return each step's retention status."""
    warehouse = create_scratch_warehouse(spark, folder, "batch_log")
    tables = warehouse.tiered("batch_log")
    holds_df = (
        read_dataset(spark, folder, "error_log")
        .filter("resolved_on IS NULL")
        .select("batch_id")
    )
    warehouse.apply(
        "archive",
        related.archive_unless_held,
        tables,
        AGE_POLICY.archive,
        holds_df,
        AS_OF,
    )
    retention_status = (
        when(col("tier") == "archive", "archived")
        .when(AGE_POLICY.archive.condition(AS_OF), "held")
        .otherwise("live")
    )
    tiers_df = retention.read_tiers(tables).stacked()
    return tiers_df.select(
        "log_id", "batch_id", "changed_at", retention_status.alias("fate")
    )


def archive_whole_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Archive batches whose steps are all past the cutoff, with their errors; return one row per archived batch."""
    warehouse = create_scratch_warehouse(spark, folder, "batch_log", "error_log")
    step_tables = warehouse.tiered("batch_log")
    error_tables = warehouse.tiered("error_log")
    warehouse.apply(
        "archive",
        related.archive_whole_groups,
        step_tables,
        [error_tables],
        ["batch_id"],
        AGE_POLICY.archive,
        AS_OF,
    )
    archived_steps_df = step_tables.archive.read().selectExpr(
        "batch_id", ARCHIVED_AT_COLUMN, "changed_at", "true AS is_step"
    )
    archived_errors_df = error_tables.archive.read().selectExpr(
        "batch_id", ARCHIVED_AT_COLUMN, "NULL", "false"
    )
    return (
        archived_steps_df.union(archived_errors_df)
        .groupBy("batch_id")
        .agg(
            expr("count_if(is_step) AS log_rows"),
            expr("count_if(NOT is_step) AS error_rows"),
            F.max("changed_at").alias("last_changed_at"),
            F.max(ARCHIVED_AT_COLUMN).alias(ARCHIVED_AT_COLUMN),
        )
    )


def _aggregate_daily_calls(calls: DataFrame) -> DataFrame:
    return calls.groupBy(
        col("started_at").cast("date").alias("call_day"), "endpoint"
    ).agg(
        count("*").alias("calls"),
        expr("count_if(http_status >= 500) AS failed_calls"),
        expr("count_if(finished_at IS NULL) AS unfinished_calls"),
        count_distinct("feed_id").alias("feeds"),
    )


def summarize_then_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate API calls over 90 days old by day and endpoint, then delete them; return the aggregates."""
    warehouse = create_scratch_warehouse(spark, folder, "api_log")
    calls_table = warehouse.table("api_log")
    summary_table = warehouse.table("api_log_daily")
    rule = Rule(ARCHIVE_DAYS, "started_at")
    warehouse.apply(
        "summarize",
        related.summarize_then_delete,
        calls_table,
        summary_table,
        rule,
        _aggregate_daily_calls,
        AS_OF,
    )
    return summary_table.read().drop(ARCHIVED_AT_COLUMN)
