"""Preview the effect of retention policies without modifying or creating anything."""

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import datetime
from functools import cache, partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, count_if, lit

from ebbline.errors import RetentionError
from ebbline.functions.names import quoted
from ebbline.model import (
    ARCHIVE_NAME_COLUMNS,
    ARCHIVE_SUFFIX,
    SOURCE_NAME_COLUMNS,
    Site,
)
from ebbline.operators import estate, tiering
from ebbline.operators.policies import derive_targets
from ebbline.operators.rule_documents import with_parsed_rules
from ebbline.operators.rules import Policy
from ebbline.operators.tiering import Tiers
from ebbline.parallel import run_in_parallel_batches
from ebbline.plans.binding import (
    bind_tables,
    create_isolated_session,
    register_post_move_views,
)
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.runner import resolve_policy_tables
from ebbline.sources.datasets import create_paged_df
from ebbline.sources.inventory import catalog_columns
from ebbline.sources.tables import Table
from ebbline.sources.warehouse import Warehouse

DRY_RUN_SCHEMA = (
    "policy_id bigint, source_rows bigint, archive_due bigint, purge_due bigint"
)

# Returns the source and archive DataFrames for a policy row, in a session that can resolve the
# tables its rules reference. A missing table is returned as None.
TableOpener = Callable[[Row, Policy], tuple[DataFrame | None, DataFrame | None]]


def preflight(store: PolicyStore) -> DataFrame:
    """Report which active policies would fail, using only their rules and catalog metadata."""
    policies_df = derive_targets(store.policies.read(), store.site)
    sources_df = policies_df.select(*SOURCE_NAME_COLUMNS[:2])
    archives_df = policies_df.select(*ARCHIVE_NAME_COLUMNS[:2])
    namespaces = sources_df.union(archives_df).dropna().distinct().toLocalIterator()
    return estate.preflight(policies_df, catalog_columns(store.warehouse, namespaces))


def make_warehouse_opener(warehouse: Warehouse, site: Site = Site()) -> TableOpener:
    """Return an opener that reads the tables a run in ``warehouse`` would process."""

    def read_if_exists(table: Table) -> DataFrame | None:
        return table.read() if table.exists() else None

    def open_tables(
        row: Row, policy: Policy
    ) -> tuple[DataFrame | None, DataFrame | None]:
        try:
            tables = bind_tables(resolve_policy_tables(warehouse, row, site), policy)
        except RetentionError:
            return None, None
        return read_if_exists(tables.live), read_if_exists(tables.archive)

    return open_tables


def make_parquet_opener(
    spark: SparkSession, locations: Mapping[str, str]
) -> TableOpener:
    """Return an opener that reads Parquet by case-insensitive table name, ignoring catalog and schema."""
    paths = {name.lower(): path for name, path in locations.items()}
    read_cached = cache(lambda name: spark.read.parquet(paths[name]))

    def open_tables(
        row: Row, policy: Policy
    ) -> tuple[DataFrame | None, DataFrame | None]:
        read = read_cached
        if policy.consults_tables:
            session = create_isolated_session(spark)
            dfs_by_name = {
                name: session.read.schema(read_cached(name).schema).parquet(paths[name])
                for name in paths
            }
            for name, df in dfs_by_name.items():
                df.createTempView(quoted(name))
            read = dfs_by_name.get
        source_name = (row.source_table or "").lower()
        return tuple(
            read(name) if name in paths else None
            for name in (source_name, source_name + ARCHIVE_SUFFIX.lower())
        )

    return open_tables


def dry_run(
    policies_df: DataFrame, open_tables: TableOpener, as_of: datetime
) -> DataFrame:
    """Count each policy's source rows and the rows due for archival and purge.

    Policies are evaluated independently, including inactive ones. The due counts are null if the
    policy has a hook or a rule cannot be evaluated, and all counts are null if the source is missing.
    Invalid rules can only be detected by running them, so each policy is counted eagerly in its own
    Spark jobs, with several policies in parallel. Only the three counts are retained.
    """
    spark = policies_df.sparkSession
    jobs = (
        partial(_count_policy_rows, row, open_tables, as_of)
        for row in with_parsed_rules(policies_df).toLocalIterator()
    )
    return create_paged_df(spark, run_in_parallel_batches(spark, jobs), DRY_RUN_SCHEMA)


def _count_policy_rows(row: Row, open_tables: TableOpener, as_of: datetime) -> dict:
    try:
        policy = Policy.from_row(row)
    except RetentionError:
        policy = None
    source_df, archive_df = open_tables(row, policy or Policy())
    if source_df is None:
        return {"policy_id": row.policy_id}
    counts = None
    if policy and not policy.hook:
        with suppress(PySparkException):
            counts = _count_due(row.source_table, source_df, archive_df, policy, as_of)
    return {
        "policy_id": row.policy_id,
        **(counts or {"source_rows": source_df.count()}),
    }


def _count_due(
    table_name: str,
    source_df: DataFrame,
    archive_df: DataFrame | None,
    policy: Policy,
    as_of: datetime,
) -> dict:
    always_false = lit(False)
    archive_condition = (
        policy.archive.condition(as_of) if policy.archive else always_false
    )
    purge_condition = (
        policy.purge.condition(as_of)
        if policy.purge and not policy.archive
        else always_false
    )
    counts_df = source_df.alias(table_name).agg(
        count("*").alias("source_rows"),
        count_if(archive_condition).alias("archive_due"),
        count_if(purge_condition).alias("purge_due"),
    )
    counts = counts_df.collect()[0].asDict()
    if policy.archive and policy.purge:
        incoming_df = tiering.add_archive_timestamp(
            source_df.alias(table_name).filter(archive_condition), as_of
        )
        archive_df = (
            tiering.add_archive_timestamp(source_df.limit(0), as_of)
            if archive_df is None
            else archive_df
        )
        if policy.purge.consults_tables:
            register_post_move_views(
                Tiers(source_df, archive_df), table_name, policy.archive, as_of
            )
        merged_schema = archive_df.unionByName(
            incoming_df, allowMissingColumns=True
        ).schema.toNullable()
        aligned_dfs = [
            df.to(merged_schema).alias(table_name + ARCHIVE_SUFFIX)
            for df in (archive_df, incoming_df)
        ]
        counts["purge_due"] = sum(
            tiering.count_due(df, policy.purge, as_of) for df in aligned_dfs
        )
    return counts
