"""Schemas, constraints, defaults and naming conventions for the policy table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Archive table column that records when each row was archived.
ARCHIVED_AT_COLUMN = "archived_at"

# Archive table and unified view names are derived from the source table name.
ARCHIVE_SUFFIX = "_ARCHV"
VIEW_PREFIX = "VW_"

# Run statuses. A failed policy's status is FAILED_PREFIX followed by the failure reason.
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
FAILED_PREFIX = "FAILED - "
NOT_RUN = "NOT RUN"

# User id recorded for changes made by the system.
SYSTEM_USER_ID = 99999999

POLICY_SCHEMA = (
    StructType()
    .add("policy_id", LongType())
    .add("sort_order", LongType())
    .add("source_catalog", StringType())
    .add("source_schema", StringType())
    .add("source_table", StringType())
    .add("purge_enabled", BooleanType())
    .add("archive_enabled", BooleanType())
    .add("archive_catalog", StringType())
    .add("archive_schema", StringType())
    .add("archive_table", StringType())
    .add("view_name", StringType())
    .add("rules_json", StringType())
    .add("active", BooleanType())
    .add("status", StringType())
    .add("last_run_at", TimestampNTZType())
    .add("created_at", TimestampNTZType())
    .add("created_by", LongType())
    .add("changed_at", TimestampNTZType())
    .add("changed_by", LongType())
)
POLICY_COLUMNS = tuple(POLICY_SCHEMA.names)

# A change data capture (CDC) event for the policy table: the operation and the policy's after-image.
CHANGE_SCHEMA = StructType(
    [
        StructField("change_seq", LongType()),
        StructField("committed_at", TimestampNTZType()),
        StructField("op", StringType()),
        *POLICY_SCHEMA.fields,
    ]
)

# A submitted policy request, before validation.
REQUEST_SCHEMA = (
    "request_id bigint, sort_order bigint, source_catalog string, source_schema string,"
    " source_table string, purge_enabled boolean, archive_enabled boolean, archive_catalog string,"
    " archive_schema string, archive_table string, rules_json string, created_by bigint,"
    " received_at timestamp_ntz"
)

# A status event for the start or end of an attempt to apply a policy.
OUTCOME_SCHEMA = (
    "outcome_id bigint, run_id bigint, policy_id bigint, state string, reported_at timestamp_ntz,"
    " reason string, system_error string, archive_created boolean, view_created boolean"
)

# A team notification about a newly created archive or a failed policy.
NOTICE_SCHEMA = (
    "outcome_id bigint, kind string, policy_id bigint, reported_at timestamp_ntz, subject string,"
    " table_name string, view_name string, priority string"
)

# Catalog metadata, with one row per table or view column.
CATALOG_SCHEMA = (
    "table_catalog string, table_schema string, table_name string, table_type string,"
    " column_name string, ordinal_position int, data_type string"
)

SOURCE_NAME_COLUMNS = ("source_catalog", "source_schema", "source_table")
ARCHIVE_NAME_COLUMNS = ("archive_catalog", "archive_schema", "archive_table")
RUN_ORDER_COLUMNS = ("sort_order", "policy_id")

# Constraints: required request columns, non-nullable stored columns, and maximum identifier lengths.
REQUIRED_COLUMNS = (
    "sort_order",
    *SOURCE_NAME_COLUMNS,
    "purge_enabled",
    "archive_enabled",
    "created_by",
)
NON_NULLABLE_COLUMNS = (
    "policy_id",
    *REQUIRED_COLUMNS,
    "active",
    "created_at",
    "changed_at",
    "changed_by",
)
MAX_LENGTHS = {
    "source_catalog": 128,
    "source_schema": 128,
    "source_table": 500,
    "archive_catalog": 128,
    "archive_schema": 128,
    "archive_table": 500,
}


def get_policy_defaults(as_of: datetime) -> dict[str, object]:
    """Return default values for columns omitted from a new policy. Unlisted columns default to null."""
    return {
        "purge_enabled": False,
        "archive_enabled": False,
        "active": True,
        "status": NOT_RUN,
        "created_at": as_of,
        "created_by": SYSTEM_USER_ID,
        "changed_at": as_of,
        "changed_by": SYSTEM_USER_ID,
    }


@dataclass(frozen=True)
class Site:
    """Deployment settings: the site name used in notifications, and the namespaces for archives and views."""

    name: str = "MAIN"
    archive_catalog: str = "COLD_STORE"
    archive_schema: str = "DBO"
    view_namespace: str = "MAIN.DBO"

    @property
    def namespaces(self) -> list[tuple[str, str]]:
        """The ``(catalog, schema)`` pairs for the site's own tables and for its archives."""
        catalog, _, schema = self.view_namespace.partition(".")
        return [(catalog, schema), (self.archive_catalog, self.archive_schema)]
