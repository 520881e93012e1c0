"""Jobs that move rows from live tables to their archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators import tiering
from ebbline.operators.rules import Policy
from ebbline.plans import backlog, retention
from ebbline.plans.runner import RetentionRun
from ebbline.queries.common import (
    ARCHIVE_DAYS,
    AGE_POLICY,
    MONTHLY_PARTITIONING,
    AS_OF,
    FINISHED_POLICY,
    create_store_with_policy,
    create_scratch_warehouse,
)
from ebbline.sources.changes import Transaction

MONTH_ENDS = (
    datetime(2024, 12, 31, 12),
    datetime(2025, 1, 31, 12),
    datetime(2025, 2, 28, 12),
    datetime(2025, 3, 31, 12),
)

# Select expressions that flatten the API log's nested and binary values into scalar columns.
FLAT_CALL_COLUMNS = (
    "trace_id",
    "feed_id",
    "endpoint",
    "http_status",
    "started_at",
    "finished_at",
    "body",
    "caller.app AS caller_app",
    "caller.build AS caller_build",
    "array_size(tags) AS tag_count",
    "hex(digest) AS digest_hex",
    ARCHIVED_AT_COLUMN,
)


def archive_provision(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty archive and a unified view for the API log; return the view's rows."""
    warehouse = create_scratch_warehouse(spark, folder, "api_log")
    tables = warehouse.tiered("api_log")
    warehouse.apply("provision", retention.provision, tables)
    return tables.view.read().selectExpr(*FLAT_CALL_COLUMNS)


def archive_append(spark: SparkSession, folder: str) -> DataFrame:
    """Copy load steps over 90 days old to the archive without deleting them; return the archive."""
    warehouse = create_scratch_warehouse(spark, folder, "batch_log", "batch_log_archv")
    tables = warehouse.tiered("batch_log")

    def copy_old_steps(txn: Transaction) -> None:
        retention.provision(txn, tables)
        eligible_df = tiering.select(tables.live.read(), AGE_POLICY.archive, AS_OF)
        retention.append_to_archive(txn, tables, eligible_df, AS_OF)

    warehouse.apply("copy", copy_old_steps)
    return tables.archive.read()


def archive_move(spark: SparkSession, folder: str) -> DataFrame:
    """Move load steps over 90 days old to their existing archive; return both tiers.

    ``as_of`` has fractional seconds, which apply to the cutoff but are truncated in the archive timestamp.
    """
    warehouse = create_scratch_warehouse(spark, folder, "batch_log", "batch_log_archv")
    tables = warehouse.tiered("batch_log")
    as_of = AS_OF.replace(microsecond=750_000)
    warehouse.apply(
        "move",
        retention.apply_policy,
        tables,
        Policy(archive=AGE_POLICY.archive),
        as_of,
    )
    tiers = retention.read_tiers(tables)
    return tiers.stacked().select(
        "tier", *tiers.live.columns, "worker_name", ARCHIVED_AT_COLUMN
    )


def apply_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Archive finished load steps after 90 days and purge them after 365; return both tiers."""
    warehouse = create_scratch_warehouse(spark, folder, "batch_log", "batch_log_archv")
    tables = warehouse.tiered("batch_log")
    warehouse.apply("retain", retention.apply_policy, tables, FINISHED_POLICY, AS_OF)
    tiers = retention.read_tiers(tables)
    return tiers.stacked().select("tier", *tiers.live.columns, ARCHIVED_AT_COLUMN)


def archive_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the API log for the first time, which creates its archive and view and records a notice.

    The table has nested columns and no primary key. A call's age is based on ``finished_at``, falling
    back to ``started_at``.
    """
    warehouse = create_scratch_warehouse(spark, folder, "api_log")
    rule = {
        "ARCHV_IN_DAYS": ARCHIVE_DAYS,
        "DATE_FILTER": "coalesce(finished_at, started_at)",
    }
    RetentionRun(
        create_store_with_policy(warehouse, "api_log", {"ARCHV_DTL": rule}), "first"
    ).run(AS_OF)
    return (
        retention.read_tiers(warehouse.tiered("api_log"))
        .stacked()
        .selectExpr(*FLAT_CALL_COLUMNS)
    )


def scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and purge the batch log at four consecutive month ends; return the remaining rows.

    Both tiers are partitioned by month, so once the backlog is cleared each run touches only two
    partitions per tier.
    """
    warehouse = create_scratch_warehouse(
        spark, folder, "batch_log", "batch_log_archv", partitioning=MONTHLY_PARTITIONING
    )
    tables = warehouse.tiered("batch_log")
    backlog.run_schedule(warehouse, "month end", tables, AGE_POLICY, MONTH_ENDS)
    tiers_df = retention.read_tiers(tables).stacked()
    return tiers_df.select(
        "tier", "log_id", "feed_id", "status", "changed_at", ARCHIVED_AT_COLUMN
    )
