"""Recover from failed, premature or interrupted archive runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.model import FAILED_PREFIX, ARCHIVED_AT_COLUMN
from ebbline.operators import copies
from ebbline.plans import recovery, retention
from ebbline.plans.runner import RetentionRun
from ebbline.queries.common import (
    ARCHIVE_DAYS,
    AS_OF,
    LOG_COLUMNS,
    create_store_with_policy,
    create_scratch_warehouse,
)
from ebbline.sources.datasets import read_dataset

FIRST_PREMATURE_RUN = datetime(2024, 10, 1)


def archive_widen_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a policy after a column is added to its live table, and return both tiers.

    The first run fails with a schema mismatch and deactivates the policy. The archive schema is
    then evolved, the policy is reactivated, and a second run archives the backlog.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, "error_log", "error_log_archv"
    )
    tables = warehouse.tiered("error_log")
    rules = {"ARCHV_DTL": {"ARCHV_IN_DAYS": ARCHIVE_DAYS, "DATE_FILTER": "logged_at"}}
    store = create_store_with_policy(warehouse, "error_log", rules)
    RetentionRun(store, "first").run(AS_OF)

    recovery.evolve_archive_schema(tables)
    has_schema_mismatch = col("status").startswith(f"{FAILED_PREFIX}SCHEMA_MISMATCH")
    warehouse.apply("reactivate", store.reactivate, has_schema_mismatch, AS_OF)
    RetentionRun(store, "retry").run(AS_OF)

    tiers = retention.read_tiers(tables)
    return tiers.stacked().select("tier", *tiers.live.columns, ARCHIVED_AT_COLUMN)


def archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore batch log rows archived since October and return the live table with a ``restored`` flag."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "batch_log", "batch_log_archv"
    )
    tables = warehouse.tiered("batch_log")
    initial_snapshot = tables.live.snapshot()
    warehouse.apply(
        "restore",
        recovery.restore,
        tables,
        col(ARCHIVED_AT_COLUMN) >= timestamp_ntz_lit(FIRST_PREMATURE_RUN),
    )
    restored_df = (
        tables.live.snapshot()
        .added_since(initial_snapshot)
        .withColumn("restored", lit(True))
    )
    return initial_snapshot.rows.withColumn("restored", lit(False)).union(restored_df)


def repair_half_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete live batch log rows that an interrupted move already archived; return the repair report."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "batch_log", "batch_log_archv"
    )
    report_table = warehouse.table("half_moved_rows")
    warehouse.apply(
        "repair",
        recovery.finish_half_moves,
        warehouse.tiered("batch_log"),
        report_table,
    )
    return report_table.read().select(
        "log_id", "status", "changed_at", "live_copies", "archive_copies", "removed"
    )


def archived_twice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch log rows archived by multiple runs, as happens when an interrupted move is not repaired."""
    archive_df = read_dataset(spark, data_dir, "batch_log_archv").select(
        *LOG_COLUMNS, ARCHIVED_AT_COLUMN
    )
    return copies.find_rearchived_rows(archive_df).select(
        "log_id",
        "status",
        "changed_at",
        "stamps",
        "copies",
        "first_archived_at",
        "last_archived_at",
    )
