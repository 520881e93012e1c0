"""Run policies end to end on scratch copies, leaving the original tables unchanged."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ebbline.parallel import run_in_parallel
from ebbline.plans.hooks import Hooks
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.runner import RetentionRun
from ebbline.sources.warehouse import Warehouse

RUN_NAME = "rehearsal"


def create_scratch_store(
    policies_df: DataFrame, locations: Mapping[str, str]
) -> PolicyStore:
    """Create a policy store in a scratch warehouse, with a copy of each table's Parquet data.

    Tables are resolved by name only, ignoring the policy's catalog and schema.
    """
    spark = policies_df.sparkSession
    store = PolicyStore(Warehouse.scratch(spark, any_namespace=True))
    source_dfs = run_in_parallel(
        spark, [partial(spark.read.parquet, path) for path in locations.values()]
    )
    copy_tables = partial(store.warehouse.load, dict(zip(locations, source_dfs)))
    run_in_parallel(spark, [copy_tables, partial(store.install, policies_df)])
    return store


def run_on_copies(
    policies_df: DataFrame,
    locations: Mapping[str, str],
    as_of: datetime,
    hooks: Hooks | None = None,
) -> RetentionRun:
    """Run the policies on table copies as of ``as_of``. The returned run gives access to all its output."""
    run = RetentionRun(
        create_scratch_store(policies_df, locations), RUN_NAME, hooks or Hooks()
    )
    run.run(as_of)
    return run
