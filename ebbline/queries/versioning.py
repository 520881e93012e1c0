"""Maintain the policy table's SCD Type 2 history. Each job returns the full updated history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.model import FAILED
from ebbline.operators import history
from ebbline.operators.history import POLICY_FEED
from ebbline.operators.rules import Policy, Rule
from ebbline.plans import retention
from ebbline.plans.history_store import HISTORY_LAYOUT, ProcessedChangeLog, HistoryStore
from ebbline.queries.common import (
    ARCHIVE_DAYS,
    AS_OF,
    PURGE_DAYS,
    POLICY_SUMMARY_COLUMNS,
    create_fleet_store,
    summarize_versions,
    create_scratch_warehouse,
)
from ebbline.sources.datasets import read_dataset
from ebbline.sources.warehouse import Warehouse

LONG_INACTIVE_RULE = Rule(days=90, date="changed_at", filter="NOT active")


def _create_history_store(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, HistoryStore]:
    warehouse = create_scratch_warehouse(
        spark, data_dir, "policy_history", partitioning=HISTORY_LAYOUT
    )
    return warehouse, HistoryStore(warehouse.table("policy_history"), POLICY_FEED.keys)


def _load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "policy_changes")


def history_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a version for each newly inserted policy."""
    warehouse, history_store = _create_history_store(spark, data_dir)
    warehouse.apply(
        "insert",
        history_store.insert_new_keys,
        _load_changes(spark, data_dir),
        POLICY_FEED,
    )
    return summarize_versions(history_store.table.read())


def history_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reactivate all failed policies at once, closing their current versions and opening new ones."""
    store = create_fleet_store(spark, data_dir)
    store.warehouse.apply(
        "reactivate", store.reactivate, col("status").startswith(FAILED), AS_OF
    )
    return summarize_versions(store.history.table.read())


def history_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the policies that have been inactive for over 90 days, closing their versions."""
    store = create_fleet_store(spark, data_dir)
    store.warehouse.apply(
        "delete", store.delete, LONG_INACTIVE_RULE.condition(AS_OF), AS_OF
    )
    return summarize_versions(store.history.table.read())


def history_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record out-of-band edits in the history so that its open versions match the policy table."""
    store = create_fleet_store(spark, data_dir)
    store.warehouse.apply(
        "resync", store.history.resync, store.policies.read(), timestamp_ntz_lit(AS_OF)
    )
    return summarize_versions(store.history.table.read())


def history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from the change log alone, in one pass."""
    changes_df = _load_changes(spark, data_dir).select(
        *POLICY_FEED.order, POLICY_FEED.operation, *POLICY_SUMMARY_COLUMNS
    )
    return summarize_versions(
        history.build_versions_from_changes(changes_df, POLICY_FEED), "change_seq"
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of changes into the stored history, rejecting late-arriving changes."""
    warehouse, history_store = _create_history_store(spark, data_dir)
    change_log = ProcessedChangeLog(
        POLICY_FEED, warehouse.table("applied_changes"), warehouse.table("late_changes")
    )
    warehouse.apply(
        "merge", history_store.merge, _load_changes(spark, data_dir), change_log
    )
    return summarize_versions(history_store.table.read())


def history_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the stored history, splitting existing versions at late-arriving changes."""
    warehouse, history_store = _create_history_store(spark, data_dir)
    warehouse.apply(
        "weave", history_store.weave, _load_changes(spark, data_dir), POLICY_FEED
    )
    return summarize_versions(history_store.table.read())


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions 90 days after they close and purge them after 365; open versions never expire."""
    warehouse, _ = _create_history_store(spark, data_dir)
    tables = warehouse.tiered("policy_history")
    policy = Policy(Rule(ARCHIVE_DAYS, "valid_to"), Rule(PURGE_DAYS, "valid_to"))
    warehouse.apply("retain", retention.apply_policy, tables, policy, AS_OF)
    return summarize_versions(retention.read_tiers(tables).stacked(), "tier")
