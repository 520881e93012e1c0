"""Jobs that apply defaults, check constraints and assign keys for tables with no built-in enforcement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, struct

from ebbline import model
from ebbline.operators import integrity, policies
from ebbline.operators.numbering import get_next_key, add_row_numbers
from ebbline.queries.common import AS_OF, fleet_policies, load_log_tiers
from ebbline.sources.datasets import read_dataset


def _load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "policy_requests")


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Conform requests to the policy schema, filling omitted columns with defaults and preserving nulls."""
    filled_df = policies.with_policy_defaults(_load_requests(spark, folder), AS_OF)
    return filled_df.select("request_id", *model.POLICY_COLUMNS).drop("policy_id")


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request values that violate a not-null or maximum length constraint."""
    return integrity.find_column_violations(
        _load_requests(spark, folder),
        ["request_id"],
        model.REQUIRED_COLUMNS,
        model.MAX_LENGTHS,
    )


def check_all_or_none(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that set some but not all of the archive name columns."""
    archive_names_df = _load_requests(spark, folder).select(
        "request_id", *model.ARCHIVE_NAME_COLUMNS
    )
    return integrity.find_partially_null_rows(
        archive_names_df, model.ARCHIVE_NAME_COLUMNS
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose sort order or source duplicates that of another request or a stored policy."""
    unique_keys = {
        "sort_order": col("sort_order"),
        "source_name": struct(*map(lower, model.SOURCE_NAME_COLUMNS)),
    }
    conflicts_df = integrity.find_unique_key_conflicts(
        _load_requests(spark, folder),
        fleet_policies(spark, folder),
        ["request_id"],
        unique_keys,
    )
    return conflicts_df.withColumnRenamed("incoming_rows", "request_rows")


def check_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the API calls whose body is not a JSON object or array."""
    calls_df = read_dataset(spark, folder, "api_log")
    return integrity.find_invalid_json_rows(calls_df, "body").select(
        "trace_id", "started_at", "body"
    )


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive IDs to live load steps in creation order, starting above the maximum ID in either tier."""
    tiers = load_log_tiers(spark, folder)
    steps_df = tiers.live.selectExpr(
        "created_at IS NULL AS undated", "created_at", "log_id"
    )
    numbered_df = add_row_numbers(
        steps_df, steps_df.columns, "new_id", first=get_next_key("log_id", *tiers)
    )
    return numbered_df.select("new_id", "log_id", "created_at")
