"""Permanently delete rows from live and archive tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.rules import Policy, Rule
from ebbline.plans import retention
from ebbline.plans.backlog import BacklogPurge
from ebbline.queries.common import (
    AGE_POLICY,
    MONTHLY_PARTITIONING,
    AS_OF,
    LOG_COLUMNS,
    PURGE_DAYS,
    create_scratch_warehouse,
)
from ebbline.sources.partitioning import Partitioning, period_label

NOISE_RULES = """{"PURGE_DTL": {"COLUMN_FILTER":
    "endpoint = '/health' OR http_status = 304 OR array_contains(tags, 'probe')"}}"""


def _copy_and_purge(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    rule: Rule,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    warehouse = create_scratch_warehouse(
        spark, data_dir, table_name, partitioning=partitioning
    )
    warehouse.apply("purge", retention.purge, warehouse.table(table_name), rule, AS_OF)
    return warehouse.table(table_name).read()


def purge_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge errors older than 365 days directly from the live table and return the remaining rows."""
    return _copy_and_purge(spark, data_dir, "error_log", Rule(PURGE_DAYS, "logged_at"))


def purge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge batch log rows archived more than 365 days ago and return the remaining archive rows."""
    remaining_df = _copy_and_purge(
        spark, data_dir, "batch_log_archv", Rule(PURGE_DAYS, ARCHIVED_AT_COLUMN)
    )
    return remaining_df.select(*LOG_COLUMNS, "worker_name", ARCHIVED_AT_COLUMN)


def purge_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge health checks, cache hits and probes of any age from the API log; return the remaining rows."""
    rule = Policy.from_document(spark, NOISE_RULES, purge=True).purge
    return _copy_and_purge(spark, data_dir, "api_log", rule).selectExpr(
        "trace_id",
        "feed_id",
        "endpoint",
        "http_status",
        "started_at",
        "finished_at",
        "array_size(tags) AS tag_count",
    )


def purge_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a batch log partitioned by month and summarize the remaining partitions.

    Files in expired partitions are deleted, the cutoff partition is rewritten, and later ones are not read.
    """
    remaining_df = _copy_and_purge(
        spark, data_dir, "batch_log", AGE_POLICY.purge, MONTHLY_PARTITIONING
    )
    return remaining_df.groupBy(
        period_label(col("changed_at"), "month").alias("log_month")
    ).agg(
        count("*").alias("kept_rows"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the archive backlog in batches of 25%, oldest days first, and return the progress ledger."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "batch_log_archv", partitioning=MONTHLY_PARTITIONING
    )
    archive = warehouse.table("batch_log_archv")
    ledger = warehouse.table("drain_ledger")
    BacklogPurge(
        warehouse, "year end", archive, ledger, AGE_POLICY.purge, AS_OF, share=0.25
    ).run()
    return ledger.read().drop("drain", "budget")
