"""Timestamps, rules and setup helpers shared by the built-in jobs."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.functions.clock import format_timestamp
from ebbline.model import POLICY_SCHEMA, get_policy_defaults
from ebbline.operators import policies
from ebbline.operators.rules import Policy, Rule
from ebbline.operators.tiering import Tiers
from ebbline.plans.policy_store import PolicyStore
from ebbline.sources.datasets import create_local_df, read_dataset, read_datasets
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.warehouse import Warehouse

AS_OF = datetime(2024, 12, 31, 12)
MID_YEAR = datetime(2024, 7, 1)
ARCHIVE_DAYS = 90
PURGE_DAYS = 365

# Schema of ``batch_log``, which has one row per step of a data load.
LOG_COLUMN_TYPES = {
    "log_id": "bigint",
    "batch_id": "bigint",
    "feed_id": "bigint",
    "source_system": "string",
    "step_name": "string",
    "stage": "int",
    "status": "string",
    "row_count": "bigint",
    "amount": "decimal(18,2)",
    "message": "string",
    "created_at": "timestamp_ntz",
    "changed_at": "timestamp_ntz",
}
LOG_COLUMNS = tuple(LOG_COLUMN_TYPES)
LOG_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LOG_COLUMN_TYPES.items()
)

# Matches load steps that have been fully processed.
FINISHED_FILTER = "stage = 2 AND status = 'Processed'"

# Retention policies for the batch log: one for all steps and one for finished steps only.
AGE_POLICY = Policy(Rule(ARCHIVE_DAYS, "changed_at"), Rule(PURGE_DAYS, "changed_at"))
FINISHED_POLICY = Policy(
    Rule(ARCHIVE_DAYS, "changed_at", FINISHED_FILTER),
    Rule(PURGE_DAYS, "changed_at", FINISHED_FILTER),
)

MONTHLY_PARTITIONING = Partitioning.calendar("changed_at", "month")

# Policy columns included in version summaries.
POLICY_SUMMARY_COLUMNS = ("policy_id", "source_table", "active", "status", "rules_json")


def load_log_tiers(spark: SparkSession, folder: str) -> Tiers:
    """Read the batch log and its archive from the input folder."""
    return Tiers(*read_datasets(spark, folder, "batch_log", "batch_log_archv"))


def create_scratch_warehouse(
    spark: SparkSession,
    folder: str,
    *table_names: str,
    partitioning: Partitioning = Partitioning(),
) -> Warehouse:
    """Create a scratch warehouse containing copies of the given tables."""
    warehouse = Warehouse.scratch(spark)
    tables = dict(zip(table_names, read_datasets(spark, folder, *table_names)))
    warehouse.load(tables, dict.fromkeys(table_names, partitioning))
    return warehouse


def create_fleet_store(spark: SparkSession, folder: str) -> PolicyStore:
    """Create a policy store with scratch copies of the fleet's policy table and its history."""
    store = PolicyStore(Warehouse.scratch(spark))
    store.install(*read_datasets(spark, folder, "fleet_policies", "policy_history"))
    return store


def fleet_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fleet's policy table from the input folder."""
    return read_dataset(spark, folder, "fleet_policies")


def summarize_versions(versions_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select each version's summary columns. ``valid_to`` is a string because year 9999 overflows pandas timestamps."""
    valid_to = format_timestamp(col("valid_to")).alias("valid_to")
    return versions_df.select(
        *leading_columns, *POLICY_SUMMARY_COLUMNS, "valid_from", valid_to
    )


def create_store_with_policy(
    warehouse: Warehouse, table_name: str, rules: Mapping
) -> PolicyStore:
    """Create a policy store with a single policy for ``table_name``, with all the given rules enabled."""
    settings = {
        "policy_id": 1,
        "sort_order": 1,
        "source_catalog": "MAIN",
        "source_schema": "DBO",
        "source_table": table_name,
        "archive_enabled": "ARCHV_DTL" in rules,
        "purge_enabled": "PURGE_DTL" in rules,
        "rules_json": json.dumps(rules),
    }
    policy_df = create_local_df(
        warehouse.spark, [get_policy_defaults(AS_OF) | settings], POLICY_SCHEMA
    )
    store = PolicyStore(warehouse)
    store.install(policies.derive_targets(policy_df))
    return store
