"""Jobs that validate the fleet's policies against the catalog and against each other."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import dependencies, estate
from ebbline.queries.common import fleet_policies
from ebbline.sources.datasets import read_datasets


def _load_policies_and_catalog(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_datasets(spark, folder, "fleet_policies", "catalog_columns")


def resolve_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each policy's live table, archive and view exist."""
    return estate.resolve_tables(*_load_policies_and_catalog(spark, folder))


def archive_provision_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns of each archive table that still needs to be created."""
    return estate.build_provision_plan(*_load_policies_and_catalog(spark, folder))


def archive_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect column-level schema drift between live tables and their archives."""
    return estate.detect_schema_drift(*_load_policies_and_catalog(spark, folder))


def fleet_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Report which active policies would fail in the next run, and why."""
    return estate.preflight(*_load_policies_and_catalog(spark, folder))


def retention_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each table is covered by a policy that prevents unbounded growth."""
    return estate.coverage(*_load_policies_and_catalog(spark, folder))


def shared_target_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find source tables that map to the same archive table or view."""
    return estate.find_shared_targets(fleet_policies(spark, folder))


def archive_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """List all tables downstream of each source, including archives of archives."""
    return dependencies.compute_archive_lineage(fleet_policies(spark, folder))


def independent_run_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Split active policies into groups that share no tables and can run in parallel."""
    return dependencies.assign_run_groups(fleet_policies(spark, folder))
