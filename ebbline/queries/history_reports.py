"""Point-in-time queries, audits and reports over the policy table's version history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ebbline.functions.clock import format_timestamp
from ebbline.model import ARCHIVE_NAME_COLUMNS, SOURCE_NAME_COLUMNS
from ebbline.operators import history_audit, run_analysis, time_travel
from ebbline.queries.common import AS_OF, MID_YEAR, fleet_policies
from ebbline.sources.datasets import read_dataset

POLICY_KEYS = ["policy_id"]
TRAINING_END = datetime(2024, 10, 1)

# User-configured columns, as opposed to the status columns that every run updates.
SETTING_COLUMNS = (
    "sort_order",
    *SOURCE_NAME_COLUMNS,
    "purge_enabled",
    "archive_enabled",
    *ARCHIVE_NAME_COLUMNS,
    "rules_json",
    "active",
)


def _load_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "policy_history")


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the policy table as of 1 July 2024."""
    return time_travel.as_of(_load_history(spark, folder), POLICY_KEYS, MID_YEAR)


def history_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find policies whose history has overlaps, gaps, reversed intervals or multiple open versions."""
    return history_audit.find_interval_violations(
        _load_history(spark, folder), POLICY_KEYS
    )


def history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find policies whose open version differs from their current row, e.g. after an unversioned update."""
    return history_audit.reconcile(
        fleet_policies(spark, folder), _load_history(spark, folder), POLICY_KEYS
    )


def history_column_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List each change to a policy setting with its author, timestamp, and old and new values."""
    return history_audit.find_column_changes(
        _load_history(spark, folder), POLICY_KEYS, SETTING_COLUMNS, ["changed_by"]
    )


def history_setting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which each policy's flags and rules were unchanged, ignoring status updates."""
    group_columns = [
        *POLICY_KEYS,
        "active",
        "archive_enabled",
        "purge_enabled",
        "rules_json",
    ]
    periods_df = history_audit.merge_periods(
        _load_history(spark, folder), group_columns
    )
    return periods_df.withColumn("valid_to", format_timestamp(col("valid_to")))


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the durations of each policy's successful runs and count those over five times the median."""
    return run_analysis.run_durations(_load_history(spark, folder), slow_factor=5)


def policy_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each policy remained inactive after each failure."""
    return run_analysis.find_outages(_load_history(spark, folder), AS_OF)


def policy_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that each policy's next run fails, based on its runs before October 2024."""
    return run_analysis.estimate_failure_risk(
        _load_history(spark, folder), TRAINING_END
    )


def errors_with_policy_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each retention error to the policy rules in effect when it was logged."""
    errors_df = (
        read_dataset(spark, folder, "error_log")
        .filter("policy_id IS NOT NULL")
        .select("error_id", "policy_id", "logged_at")
    )
    history_df = _load_history(spark, folder)
    return time_travel.point_in_time_join(
        errors_df, history_df, POLICY_KEYS, "logged_at", ["rules_json"]
    )


def active_policies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count the existing, active, archiving and purging policies for each day of 2024."""
    conditions = {
        "known_policies": lit(True),
        "active_policies": col("active"),
        "archiving_policies": expr("active AND archive_enabled"),
        "purging_policies": expr("active AND purge_enabled"),
    }
    return time_travel.count_daily_keys(
        _load_history(spark, folder),
        POLICY_KEYS,
        conditions,
        date(2024, 1, 1),
        date(2024, 12, 31),
    )
