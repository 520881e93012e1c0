"""Run each streaming query over the currently available files and return its output table."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ebbline import model
from ebbline.operators import policies
from ebbline.operators.history import POLICY_FEED
from ebbline.plans import retention
from ebbline.queries.common import (
    AGE_POLICY,
    AS_OF,
    LOG_SCHEMA,
    FINISHED_POLICY,
    fleet_policies,
    summarize_versions,
    create_scratch_warehouse,
)
from ebbline.sources.changes import Transaction
from ebbline.sources.datasets import dataset_path, read_parquet_stream
from ebbline.sources.warehouse import Warehouse
from ebbline.streaming import sink
from ebbline.streaming.changes import HistoryWriter, CurrentStateWriter
from ebbline.streaming.routing import RequestValidator, TierRouter
from ebbline.streaming.runs import RUN_RANGE, HealthCounter, StuckRunDetector


def _run_stream_to_completion(
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
    data_dir: str,
    dataset_name: str,
    schema: StructType | str,
) -> None:
    stream_df = read_parquet_stream(
        warehouse.spark, dataset_path(data_dir, dataset_name), schema
    )
    sink.start(
        stream_df, warehouse, process_batch, f"{warehouse.location}/_checkpoint"
    ).awaitTermination()


def history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the policy table's SCD Type 2 history from its CDC stream."""
    warehouse = Warehouse.scratch(spark)
    writer = HistoryWriter(
        POLICY_FEED, warehouse.table("history"), warehouse.table("deletes")
    )
    _run_stream_to_completion(
        warehouse, writer, data_dir, "policy_changes", model.CHANGE_SCHEMA
    )
    return summarize_versions(writer.versions.read(), "change_seq")


def policy_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the policy CDC stream into a current-state table, adding derived target names."""
    warehouse = Warehouse.scratch(spark)
    current_table = warehouse.table("policies")
    changes_table = warehouse.table("last_changes")
    writer = CurrentStateWriter(
        POLICY_FEED, current_table, changes_table, prepare=policies.derive_targets
    )
    _run_stream_to_completion(
        warehouse, writer, data_dir, "policy_changes", model.CHANGE_SCHEMA
    )
    return current_table.read().select(
        "policy_id",
        "change_seq",
        "committed_at",
        "source_table",
        "active",
        "archive_enabled",
        "rules_json",
        "archive_table",
    )


def run_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, completed and failed attempts per hour from the stream of run reports."""
    warehouse = Warehouse.scratch(spark)
    counter = HealthCounter(
        warehouse.table("run_health"), warehouse.table("counted_reports")
    )
    _run_stream_to_completion(
        warehouse, counter, data_dir, "run_outcomes", model.OUTCOME_SCHEMA
    )
    return counter.hours.read()


def stuck_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attempts in the run report stream that took over an hour or lack a start or end event."""
    warehouse = Warehouse.scratch(spark)
    detector = StuckRunDetector(
        warehouse.table("stuck_attempts"), warehouse.table("attempts")
    )
    _run_stream_to_completion(
        warehouse, detector, data_dir, "run_outcomes", model.OUTCOME_SCHEMA
    )
    return detector.findings.read().drop(RUN_RANGE)


def tier_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to batch log rows at ingestion and return both tiers."""
    warehouse = Warehouse.scratch(spark)
    router = TierRouter(
        warehouse.tiered("batch_log"), FINISHED_POLICY, clock=lambda: AS_OF
    )
    _run_stream_to_completion(warehouse, router, data_dir, "batch_log", LOG_SCHEMA)
    log_df = retention.read_tiers(router.tables).stacked()
    return log_df.select(
        "tier",
        "log_id",
        "batch_id",
        "stage",
        "status",
        "changed_at",
        model.ARCHIVED_AT_COLUMN,
    )


def archive_under_concurrent_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly archive and purge the batch log while a stream concurrently appends to it.

    The stream uses plain inserts and does not coordinate with retention. The final pass starts after it
    terminates. The result is read through a unified view without deduplication, so duplicates stay visible.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, "batch_log", "batch_log_archv"
    )
    tables = warehouse.tiered("batch_log", distinct_view=False)
    stream_df = read_parquet_stream(
        spark, dataset_path(data_dir, "batch_log_arrivals"), tables.live.read().schema
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_df.write.insertInto(tables.live.sql)
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{warehouse.location}/_checkpoint"
    )
    try:
        for pass_number in count(1):
            is_last_pass = query.awaitTermination(0.1)
            warehouse.apply(
                f"pass {pass_number}", retention.apply_policy, tables, AGE_POLICY, AS_OF
            )
            if is_last_pass:
                return tables.view.read().select(
                    "log_id",
                    "feed_id",
                    "status",
                    "changed_at",
                    model.ARCHIVED_AT_COLUMN,
                )
    finally:
        query.stop()


def request_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each streamed policy request and return all requests with their validation flags."""
    warehouse = Warehouse.scratch(spark)
    accepted_table = warehouse.table("accepted")
    quarantine_table = warehouse.table("quarantine")
    validator = RequestValidator(
        lambda: fleet_policies(spark, data_dir), accepted_table, quarantine_table
    )
    _run_stream_to_completion(
        warehouse, validator, data_dir, "policy_requests", model.REQUEST_SCHEMA
    )
    flags = policies.REQUEST_FLAGS
    rejected_df = quarantine_table.read().select(
        "request_id", *flags, lit(False).alias("accepted")
    )
    accepted_df = accepted_table.read().select(
        "request_id", lit(True).alias("accepted")
    )
    return rejected_df.unionByName(
        accepted_df.withColumns(dict.fromkeys(flags, lit(False)))
    )
