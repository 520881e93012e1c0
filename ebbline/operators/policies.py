"""Policy table operations: validate requests, derive targets, order runs and apply run reports."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from ebbline import model
from ebbline.functions.clock import subtract_days, timestamp_ntz_lit
from ebbline.functions.names import qualified_table_name, table_key
from ebbline.model import Site
from ebbline.operators import integrity
from ebbline.operators.numbering import add_row_numbers
from ebbline.operators.skew import lookup_join

ACCEPTED = "ACCEPTED"

WORKLIST_COLUMNS = (
    "policy_id",
    "sort_order",
    *model.SOURCE_NAME_COLUMNS,
    "purge_enabled",
    "archive_enabled",
    *model.ARCHIVE_NAME_COLUMNS,
    "view_name",
    "rules_json",
)

# Notification subjects and priority. Recipients filter on these values.
CREATED_SUBJECT = "{site} - Add code in Git for object created by system"
FAILED_SUBJECT = "{site} - Log archival or purge failed for table "
NOTICE_PRIORITY = "High"


def derive_targets(policies: DataFrame, site: Site = Site()) -> DataFrame:
    """Derive archive and view names for active, archive-enabled policies; leave others unchanged.

    The archive catalog and schema use the site defaults only when null. The archive table name and
    view name are always derived from the source table, overwriting any supplied values.
    """
    source_table = col("source_table")
    target_columns = {
        "archive_catalog": coalesce("archive_catalog", lit(site.archive_catalog)),
        "archive_schema": coalesce("archive_schema", lit(site.archive_schema)),
        "archive_table": concat(source_table, lit(model.ARCHIVE_SUFFIX)),
        "view_name": concat(
            lit(f"{site.view_namespace}.{model.VIEW_PREFIX}"), source_table
        ),
    }
    is_archiving = expr("active AND archive_enabled")
    return policies.withColumns(
        {
            name: when(is_archiving, value).otherwise(col(name))
            for name, value in target_columns.items()
        }
    )


def with_policy_defaults(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add any missing policy columns with their default values."""
    return integrity.fill_defaults(
        df, model.POLICY_SCHEMA, model.get_policy_defaults(as_of)
    )


def worklist(policies: DataFrame) -> DataFrame:
    """Return the active policies, with their execution order in ``run_position``."""
    active_policies = policies.filter("active").select(*WORKLIST_COLUMNS)
    numbered = add_row_numbers(
        active_policies, model.RUN_ORDER_COLUMNS, "run_position", order_is_key=True
    )
    return numbered.select("run_position", *WORKLIST_COLUMNS)


def _build_row_checks() -> dict[str, Column]:
    """Return the row-level constraint checks for a request, most severe first."""
    return {
        "null_value": integrity.has_null(model.REQUIRED_COLUMNS),
        "too_long": integrity.is_too_long(model.MAX_LENGTHS),
        "partial_archive": integrity.is_partially_null(model.ARCHIVE_NAME_COLUMNS),
        "bad_json": integrity.is_invalid_json("rules_json"),
    }


def _build_unique_keys() -> dict[str, Column]:
    """Return the unique keys of the policy table: sort order and source table."""
    return {
        "_order": col("sort_order"),
        "_source": table_key(model.SOURCE_NAME_COLUMNS),
    }


REQUEST_FLAGS = (
    "null_value",
    "too_long",
    "partial_archive",
    "bad_json",
    "already_taken",
)


def flag_requests(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the ``REQUEST_FLAGS`` and ``accepted`` columns, validating each request independently."""
    flagged = requests.withColumns(_build_row_checks() | _build_unique_keys())
    keyed_requests = flagged
    for name, key in _build_unique_keys().items():
        existing_keys = policies.select(
            key.alias(name), lit(True).alias(f"{name}_taken")
        ).distinct()
        flagged = lookup_join(flagged, existing_keys, [name], like=keyed_requests)
    return (
        flagged.withColumn(
            "already_taken", expr("(_order_taken OR _source_taken) IS TRUE")
        )
        .select(*requests.columns, *REQUEST_FLAGS)
        .withColumn("accepted", expr(f"NOT ({' OR '.join(REQUEST_FLAGS)})"))
    )


def with_violations(requests: DataFrame) -> DataFrame:
    """Add ``fault``: the request's most severe row-level constraint violation, or null."""
    violations = [
        when(check, name.upper()) for name, check in _build_row_checks().items()
    ]
    return requests.withColumn("fault", coalesce(*violations))


def assign_request_verdicts(
    checked_requests: DataFrame, policies: DataFrame
) -> DataFrame:
    """Replace ``fault`` from ``with_violations`` with a ``verdict``, which may also be ``DUPLICATE``.

    A unique key value is owned by the existing policy that has it, or else by the first valid
    request. Each value is aggregated to its owner and the owners are joined back on ``request_id``,
    so a value shared by many requests does not skew the join.
    """
    valid_requests = checked_requests.filter("fault IS NULL")
    with_ownership = checked_requests
    for name, key in _build_unique_keys().items():
        key_owners = (
            valid_requests.select(key.alias("value"), "request_id")
            .unionByName(policies.select(key.alias("value")), allowMissingColumns=True)
            .groupBy("value")
            .agg(
                F.min("request_id").alias("request_id"),
                expr(f"every(request_id IS NOT NULL) AS {name}_owned"),
            )
            .filter(f"{name}_owned")
            .drop("value")
        )
        with_ownership = with_ownership.join(key_owners, "request_id", "left")
    verdict = expr(
        f"coalesce(fault, if(_order_owned AND _source_owned, '{ACCEPTED}', 'DUPLICATE'))"
    )
    return with_ownership.withColumn("verdict", verdict).drop(
        "fault", "_order_owned", "_source_owned"
    )


def find_edit_violations(
    edited: DataFrame, other_policies: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return ``policy_id`` and ``fault`` for constraint violations caused by updating ``columns``.

    Only constraints on those columns are checked, so a policy with an existing violation can still
    be deactivated or fixed incrementally.
    """
    required_columns = [name for name in columns if name in model.NON_NULLABLE_COLUMNS]
    max_lengths = {
        name: limit for name, limit in model.MAX_LENGTHS.items() if name in columns
    }
    checks = {}
    if required_columns:
        checks["NULL_VALUE"] = integrity.has_null(required_columns)
    if max_lengths:
        checks["TOO_LONG"] = integrity.is_too_long(max_lengths)
    if any(name in columns for name in model.ARCHIVE_NAME_COLUMNS):
        checks["PARTIAL_ARCHIVE"] = integrity.is_partially_null(
            model.ARCHIVE_NAME_COLUMNS
        )
    if "rules_json" in columns:
        checks["BAD_JSON"] = integrity.is_invalid_json("rules_json")
    most_severe = coalesce(
        *[when(check, name) for name, check in checks.items()], lit(None).cast("string")
    )
    violations = edited.select("policy_id", most_severe.alias("fault")).dropna()
    for key_columns, key in zip(
        (["sort_order"], model.SOURCE_NAME_COLUMNS), _build_unique_keys().values()
    ):
        if any(name in columns for name in key_columns):
            conflicts = integrity.find_unique_key_conflicts(
                edited, other_policies, ["policy_id"], {"DUPLICATE": key}
            )
            violations = violations.union(conflicts.select("policy_id", "key_name"))
    return violations


def record_outcomes(policies: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply run reports to the policies, ordered by ``reported_at`` and then ``outcome_id``.

    Every report sets ``status`` and ``changed_at``. A completion or failure also sets
    ``last_run_at``, and a failure deactivates the policy regardless of later reports. All updates
    are max aggregations, so duplicate reports have no effect and each policy's reports are
    partially aggregated before the shuffle.
    """
    state = col("state")
    failure_status = concat(
        lit(model.FAILED_PREFIX), expr("coalesce(nullif(reason, ''), system_error, '')")
    )
    status = when(state == model.FAILED, failure_status).otherwise(state)
    aggregated_reports = (
        reports.filter(state.isin(model.RUNNING, model.COMPLETED, model.FAILED))
        .groupBy("policy_id")
        .agg(
            max_by(status, struct("reported_at", "outcome_id")).alias("_status"),
            F.max("reported_at").alias("_changed_at"),
            F.max(when(state != model.RUNNING, col("reported_at"))).alias(
                "_last_run_at"
            ),
            bool_or(state == model.FAILED).alias("_failed"),
        )
    )
    updates = {
        name: coalesce(f"_{name}", name)
        for name in ("status", "changed_at", "last_run_at")
    }
    return (
        policies.join(aggregated_reports, "policy_id", "left")
        .withColumns(updates | {"active": expr("active AND _failed IS NOT TRUE")})
        .select(*policies.columns)
    )


def find_stalled_policies(
    policies: DataFrame, as_of: datetime, patience_days: int
) -> DataFrame:
    """Return active, enabled policies with no run activity for more than ``patience_days``.

    A policy that is not run never fails, so it triggers no notification. ``problem`` is ``STUCK``
    (still ``RUNNING``), ``NEVER_RUN`` or ``OVERDUE``.
    """
    is_running = col("status") == model.RUNNING
    has_run = col("last_run_at").isNotNull()
    problem = when(is_running, "STUCK").when(has_run, "OVERDUE").otherwise("NEVER_RUN")
    last_activity = when(is_running, col("changed_at")).otherwise(
        coalesce("last_run_at", "created_at")
    )
    return (
        policies.filter("active AND (archive_enabled OR purge_enabled)")
        .select(
            "policy_id", problem.alias("problem"), last_activity.alias("silent_since")
        )
        .filter(
            col("silent_since") < timestamp_ntz_lit(subtract_days(as_of, patience_days))
        )
    )


def notices(
    reports: DataFrame,
    policies: DataFrame,
    site: Site = Site(),
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Build one notification per reported archive creation or failure; see ``lookup_join`` for ``heavy``."""
    event_types = array(
        when(col("archive_created"), "created"),
        when(col("state") == model.FAILED, "failed"),
    )
    events = reports.select(
        "outcome_id",
        explode(event_types).alias("kind"),
        "policy_id",
        "reported_at",
        "view_created",
    ).filter("kind IS NOT NULL")
    table_names = policies.select(
        "policy_id",
        "source_table",
        "view_name",
        qualified_table_name(model.SOURCE_NAME_COLUMNS).alias("source"),
        qualified_table_name(model.ARCHIVE_NAME_COLUMNS).alias("archive"),
    )
    subject = when(
        col("kind") == "created", CREATED_SUBJECT.format(site=site.name)
    ).otherwise(concat(lit(FAILED_SUBJECT.format(site=site.name)), "source_table"))
    return lookup_join(
        events.distinct(), table_names, ["policy_id"], "inner", like=events, heavy=heavy
    ).select(
        "outcome_id",
        "kind",
        "policy_id",
        "reported_at",
        subject.alias("subject"),
        expr("if(kind = 'created', archive, source) AS table_name"),
        expr("if(kind = 'created' AND view_created, view_name, NULL) AS view_name"),
        lit(NOTICE_PRIORITY).alias("priority"),
    )
