"""Audit all policies against catalog metadata, without reading the tables themselves.

``catalog`` has one row per column of a table or view, as in ``information_schema.columns``. Neither
input is assumed to be small. Name comparisons are case-insensitive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from ebbline import model
from ebbline.functions.names import qualified_table_name, table_key
from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.rule_documents import (
    has_active_hook,
    rule_error_code,
    with_parsed_rules,
)
from ebbline.operators.skew import lookup_join, salted_join
from ebbline.sources.scratch import pin

CATALOG_NAME_COLUMNS = ("table_catalog", "table_schema", "table_name")


def with_table_keys(policies: DataFrame) -> DataFrame:
    """Add ``source_key`` and ``archive_key``, the join keys for each policy's tables."""
    return policies.withColumns(
        {
            "source_key": table_key(model.SOURCE_NAME_COLUMNS),
            "archive_key": table_key(model.ARCHIVE_NAME_COLUMNS),
        }
    )


def _with_table_metadata(keyed_policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``source_object`` and ``archive_object`` metadata structs, null if the table is missing."""
    metadata = struct(
        bool_or(lower("column_name") == ARCHIVED_AT_COLUMN).alias("stamped"),
        F.max("ordinal_position").alias("last_position"),
    )
    table_metadata = catalog.groupBy(table_key(CATALOG_NAME_COLUMNS).alias("key")).agg(
        metadata.alias("facts")
    )
    enriched = keyed_policies
    for role in ("source", "archive"):
        role_metadata = table_metadata.toDF(f"{role}_key", f"{role}_object")
        enriched = lookup_join(
            enriched, role_metadata, [f"{role}_key"], like=keyed_policies
        )
    return enriched


def resolve_tables(policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return whether each policy's source, archive and view exist in the catalog."""
    keyed_policies = with_table_keys(policies).withColumn(
        "view_key", lower("view_name")
    )
    views = (
        catalog.filter("table_type = 'VIEW'")
        .select(
            lower(qualified_table_name(CATALOG_NAME_COLUMNS)).alias("view_key"),
            lit(True).alias("view_found"),
        )
        .distinct()
    )
    return lookup_join(
        _with_table_metadata(keyed_policies, catalog),
        views,
        ["view_key"],
        like=keyed_policies,
    ).selectExpr(
        "policy_id",
        "source_object IS NOT NULL AS source_exists",
        "archive_object IS NOT NULL AS archive_exists",
        "view_found IS NOT NULL AS view_exists",
    )


def build_provision_plan(policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the columns of each archive table that a run would create for an active policy."""
    archiving_policies = with_table_keys(policies).filter(
        "active AND archive_enabled AND archive_key IS NOT NULL"
    )
    to_provision = pin(
        _with_table_metadata(archiving_policies, catalog)
        .filter("NOT source_object.stamped AND archive_object IS NULL")
        .select("policy_id", "source_key", "source_object.last_position")
    )
    columns = catalog.select(
        table_key(CATALOG_NAME_COLUMNS).alias("source_key"),
        "ordinal_position",
        "column_name",
        "data_type",
    )
    source_columns = salted_join(
        to_provision, columns.distinct(), ["source_key"], like=(to_provision, columns)
    ).select("policy_id", "ordinal_position", "column_name", "data_type")
    timestamp_columns = to_provision.selectExpr(
        "policy_id",
        "bigint(last_position) + 1",
        f"'{ARCHIVED_AT_COLUMN}'",
        "'timestamp_ntz'",
    )
    return source_columns.union(timestamp_columns)


def _find_column_drift(resolved_policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare source and archive schemas where ``_with_table_metadata`` found both tables."""
    policies = resolved_policies.filter(
        "archive_enabled AND source_object IS NOT NULL AND archive_object IS NOT NULL"
    )
    columns = catalog.select(
        table_key(CATALOG_NAME_COLUMNS).alias("key"),
        lower("column_name").alias("column_name"),
        lower("data_type").alias("data_type"),
    )
    table_refs = policies.selectExpr(
        "policy_id",
        "stack(2, 'source', source_key, 'archive', archive_key) AS (role, key)",
    )
    timestamp_columns = policies.select(
        "policy_id", lit(ARCHIVED_AT_COLUMN).alias("column_name")
    )
    in_source = col("source_type").isNotNull()
    in_archive = col("archive_type").isNotNull()
    timestamp_drift = when(in_source, "STAMP_IN_SOURCE").when(
        ~in_archive, "STAMP_MISSING"
    )
    drift = (
        when(col("column_name") == ARCHIVED_AT_COLUMN, timestamp_drift)
        .when(~in_archive, "MISSING_IN_ARCHIVE")
        .when(~in_source, "ARCHIVE_ONLY")
        .when(expr("source_type != archive_type"), "TYPE_DIFFERS")
    )
    return (
        salted_join(table_refs, columns.distinct(), ["key"], like=(table_refs, columns))
        .unionByName(timestamp_columns, allowMissingColumns=True)
        .groupBy("policy_id", "column_name")
        .agg(
            expr("min(data_type) FILTER (WHERE role = 'source') AS source_type"),
            expr("min(data_type) FILTER (WHERE role = 'archive') AS archive_type"),
        )
        .select(
            "policy_id",
            "column_name",
            drift.alias("drift"),
            "source_type",
            "archive_type",
        )
        .filter("drift IS NOT NULL")
    )


def detect_schema_drift(policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return column-level drift between each archiving policy's source and existing archive."""
    archiving_policies = with_table_keys(policies).filter(
        "archive_enabled AND archive_key IS NOT NULL"
    )
    policy_tables = archiving_policies.select(
        "policy_id", "archive_enabled", "source_key", "archive_key"
    )
    return _find_column_drift(
        pin(_with_table_metadata(policy_tables, catalog)), catalog
    )


def preflight(policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``READY``, ``HOOK`` or the first failure reason for each active policy."""
    active_policies = with_table_keys(policies.filter("active")).select(
        "policy_id",
        "archive_enabled",
        "purge_enabled",
        "rules_json",
        "source_key",
        "archive_key",
    )
    resolved_policies = pin(_with_table_metadata(active_policies, catalog))
    incompatible_archives = (
        _find_column_drift(resolved_policies, catalog)
        .filter("drift IN ('MISSING_IN_ARCHIVE', 'STAMP_MISSING')")
        .select("policy_id", lit(True).alias("outgrown"))
        .distinct()
    )
    archive_enabled = col("archive_enabled")
    purge_enabled = col("purge_enabled")
    schema_mismatch = expr(
        "source_object.stamped OR (archive_object IS NOT NULL AND outgrown)"
    )
    status = (
        when(col("source_object").isNull(), "SOURCE_MISSING")
        .when(has_active_hook(), "HOOK")
        .when(
            archive_enabled & rule_error_code("archive").isNotNull(),
            "ARCHIVE_RULE_INVALID",
        )
        .when(archive_enabled & schema_mismatch, "SCHEMA_MISMATCH")
        .when(
            purge_enabled & rule_error_code("purge").isNotNull(), "PURGE_RULE_INVALID"
        )
        .otherwise("READY")
    )
    flagged_policies = resolved_policies.join(
        incompatible_archives, "policy_id", "left"
    )
    return with_parsed_rules(flagged_policies).select(
        "policy_id", status.alias("verdict")
    )


def find_shared_targets(policies: DataFrame) -> DataFrame:
    """Return the active archiving policies that target the same archive or view as another one."""
    targets = create_map(
        lit("archive"),
        lower(qualified_table_name(model.ARCHIVE_NAME_COLUMNS)),
        lit("view"),
        lower("view_name"),
    )
    policy_targets = (
        policies.filter("active AND archive_enabled")
        .select(*model.RUN_ORDER_COLUMNS, explode(targets).alias("kind", "target_name"))
        .filter("target_name IS NOT NULL")
    )
    shared_targets = (
        policy_targets.groupBy("kind", "target_name")
        .agg(
            count("*").alias("sharing_policies"),
            min_by("policy_id", struct(*model.RUN_ORDER_COLUMNS)).alias(
                "first_policy_id"
            ),
        )
        .filter("sharing_policies > 1")
    )
    return lookup_join(
        policy_targets, shared_targets, ["kind", "target_name"], "inner"
    ).drop("sort_order")


def coverage(policies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify every base table by its retention policy coverage.

    Catalog tables and policy table references are unioned and aggregated to avoid a join.
    """
    tables = catalog.filter("table_type = 'BASE TABLE'").select(
        table_key(CATALOG_NAME_COLUMNS).alias("key"), lit("table").alias("role")
    )
    table_refs = with_table_keys(policies).selectExpr(
        """stack(2,
            source_key, if(active AND (archive_enabled OR purge_enabled), 'managed', 'lapsed'),
            archive_key,
            if(active AND archive_enabled AND purge_enabled, 'purged_archive', 'kept_archive'))"""
    )
    roles_by_precedence = [
        when(bool_or(col("role") == role), role)
        for role in ("managed", "purged_archive", "lapsed", "kept_archive")
    ]
    has_archive_suffix = col("key.table").endswith(model.ARCHIVE_SUFFIX.lower())
    default_coverage = when(has_archive_suffix, "orphan_archive").otherwise("unmanaged")
    return (
        tables.union(table_refs)
        .groupBy("key")
        .agg(
            expr("any(role = 'table') AS listed"),
            coalesce(*roles_by_precedence).alias("claim"),
        )
        .filter("listed")
        .select("key.*", coalesce("claim", default_coverage))
        .toDF(*CATALOG_NAME_COLUMNS, "coverage")
    )
