"""Run the site's scheduled retention job on all tables referenced by its policies."""

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, regexp_substr

from ebbline.model import ARCHIVE_SUFFIX, RUNNING
from ebbline.plans.dry_run import dry_run, make_parquet_opener
from ebbline.plans.hooks import Hooks, keep_latest
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.rehearsal import create_scratch_store, run_on_copies
from ebbline.plans.runner import SKIPPED, RetentionRun
from ebbline.queries.common import AS_OF
from ebbline.sources.datasets import dataset_path, read_dataset
from ebbline.sources.journal import StagedWrite
from ebbline.sources.warehouse import Warehouse

LOG_TABLES = ("batch_log", "batch_log_archv", "api_log", "error_log", "error_log_archv")
SITE_TABLES = (
    *LOG_TABLES,
    "run_outcomes",
    "policy_requests",
    "policy_changes",
    "catalog_columns",
)


def _load_site(
    spark: SparkSession,
    data_dir: str,
    policy_dataset: str = "site_policies",
    table_names: Sequence[str] = SITE_TABLES,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the policies and a name-to-path mapping of the tables they may reference."""
    return read_dataset(spark, data_dir, policy_dataset), {
        name: dataset_path(data_dir, name) for name in table_names
    }


def _build_site_hooks() -> Hooks:
    hooks = Hooks()
    hooks.register("keep_latest", keep_latest(["policy_id"], "reported_at"))
    return hooks


def retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all site policies and return each policy's outcome and resulting table row counts."""
    run = run_on_copies(*_load_site(spark, data_dir), AS_OF, _build_site_hooks())
    return run.account().select(
        "policy_id", "outcome", "active", "last_run_at", "live_rows", "archive_rows"
    )


def cross_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run policies whose conditions reference other log tables; return their outcomes and row counts.

    Each rule sees the writes of all earlier rules, so a purge also sees its own policy's archive step.
    """
    run = run_on_copies(
        *_load_site(spark, data_dir, "lookup_policies", LOG_TABLES), AS_OF
    )
    executed_df = run.account().filter(col("outcome") != SKIPPED)
    return executed_df.select(
        "policy_id", "outcome", "moved_rows", "purged_rows", "live_rows", "archive_rows"
    )


def sql_hook_archiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run policies with SQL batch hooks and return each policy's outcome and table row counts.

    A SQL batch writes directly to its tables. If a statement fails, its policy fails, and writes
    from earlier statements are not rolled back.
    """
    site = _load_site(spark, data_dir, "hook_policies", (*LOG_TABLES, "run_outcomes"))
    run = run_on_copies(*site, AS_OF, Hooks(allow_sql=True))
    return run.account().select(
        "policy_id", "outcome", "active", "last_run_at", "live_rows", "archive_rows"
    )


def run_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all site policies and return the run's report for each, with its position in the run.

    ``error_code`` is the ebbline or Spark error code of a failed policy.
    """
    run = run_on_copies(*_load_site(spark, data_dir), AS_OF, _build_site_hooks())
    error_code = regexp_substr(coalesce("reason", "system_error"), lit("[A-Z_]{2,}"))
    return (
        run.reports()
        .filter(col("state") != RUNNING)
        .select(
            "run_position",
            "policy_id",
            "state",
            error_code.alias("error_code"),
            "moved_rows",
            "purged_rows",
            "archive_created",
        )
    )


class _SimulatedCrash(Exception):
    """Raised to interrupt a run when simulating a crash."""


class _CrashBeforeSourceDelete:
    """Simulate a crash after rows are written to the archive but before they are deleted from the source."""

    def __init__(self) -> None:
        self._written: set[str] = set()

    def __call__(self, write: StagedWrite) -> None:
        if (write.table + ARCHIVE_SUFFIX).lower() in self._written:
            raise _SimulatedCrash
        self._written.add(write.table.lower())


def retention_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery: interrupt the run twice, resume it, and return each policy's outcome.

    The first interruption is the worst case, in the middle of a move; the second is between policies.
    Each restart reopens the warehouse and recovers its state from the run name alone.
    """
    database = create_scratch_store(*_load_site(spark, data_dir)).warehouse.database

    def reopen_run(
        before_write: Callable[[StagedWrite], None] | None = None,
    ) -> RetentionRun:
        warehouse = Warehouse(
            spark, database, before_write=before_write, any_namespace=True
        )
        return RetentionRun(PolicyStore(warehouse), "drill", _build_site_hooks())

    with suppress(_SimulatedCrash):
        reopen_run(_CrashBeforeSourceDelete()).run(AS_OF)
    reopen_run().resume(should_stop=lambda: True)
    run = reopen_run()
    run.resume()

    notice_counts_df = (
        run.store.notices.read().groupBy("policy_id").agg(count("*").alias("notices"))
    )
    return (
        run.outcomes()
        .join(notice_counts_df, "policy_id", "left")
        .fillna({"notices": 0})
        .select("policy_id", "outcome", "moved_rows", "purged_rows", "notices")
    )


def retention_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each site policy would archive and purge, including inactive policies."""
    policies_df, table_paths = _load_site(spark, data_dir)
    return dry_run(policies_df, make_parquet_opener(spark, table_paths), AS_OF)
