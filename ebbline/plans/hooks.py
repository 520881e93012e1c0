"""User-defined archival hooks that a policy can run instead of its archive and purge rules."""

import re
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, md5, struct, to_json, unhex

from ebbline.errors import RetentionError
from ebbline.functions.clock import MICROSECOND_JSON_OPTIONS, timestamp_ntz_lit
from ebbline.functions.names import quoted
from ebbline.operators.rules import Policy
from ebbline.operators.skew import find_skewed_keys, lookup_join
from ebbline.operators.tiering import Tiers
from ebbline.plans import retention
from ebbline.plans.binding import create_isolated_session
from ebbline.plans.retention import RetentionResult
from ebbline.schemas import require_compatible_schema
from ebbline.sources.changes import Transaction
from ebbline.sources.datasets import count_rows_per_df
from ebbline.sources.scratch import pin
from ebbline.sources.tables import Snapshot, Table, TieredTable

# Matches a semicolon followed only by whitespace and comments.
_TRAILING_SEMICOLON = re.compile(r";(?:\s|--[^\n]*+|/\*.*?\*/)*+\Z", re.DOTALL)


class Split(NamedTuple):
    """A hook result with the rows to keep live and the rows to archive. All other rows are deleted."""

    kept: DataFrame
    moved: DataFrame


class Marking(NamedTuple):
    """A hook result that archives the live rows matching the ``moves`` predicate.

    ``enrich`` adds the columns that ``moves`` needs to a subset of the live rows, and must not drop or
    duplicate rows. This is cheaper than ``Split`` because only files with matching rows are rewritten.
    """

    moves: Column
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df


Hook = Callable[[Tiers, datetime], Split | Marking]


def keep_latest(keys: Sequence[str], time_col: str) -> Hook:
    """Return a hook that archives all but the latest rows for each key.

    Ties and rows with a null timestamp stay live. Null is treated as a regular key value.
    """

    def hook(tiers: Tiers, as_of: datetime) -> Marking:
        latest_df = pin(tiers.live.groupBy(*keys).agg(F.max(time_col).alias("_latest")))
        skewed_keys = find_skewed_keys(tiers.live, keys)
        return Marking(
            moves=col(time_col) < col("_latest"),
            enrich=lambda df: lookup_join(
                df, latest_df, keys, nulls_match=True, heavy=skewed_keys
            ),
        )

    return hook


class Hooks:
    """Registry of the hooks that policies can reference.

    With ``allow_sql``, hook text that is not a registered name is run as a batch of SQL statements.
    This lets anyone who can edit a policy run arbitrary SQL, so it is disabled by default.
    """

    def __init__(self, allow_sql: bool = False):
        self._allow_sql = allow_sql
        self._functions: dict[str, Hook] = {}

    def register(self, name: str, hook: Hook) -> None:
        """Register ``hook`` under ``name``. The hook should only read from its arguments."""
        self._functions[name] = hook

    def is_sql(self, hook_text: str | None) -> bool:
        """Return whether a policy's hook text would be run as SQL."""
        return bool(hook_text) and self._allow_sql and hook_text not in self._functions

    def apply_policy(
        self, txn: Transaction, tables: TieredTable, policy: Policy, as_of: datetime
    ) -> RetentionResult:
        """Apply a policy using its registered or SQL hook if it has one, otherwise using its rules."""
        if policy.hook in self._functions:
            return _apply_function_hook(
                txn, tables, self._functions[policy.hook], as_of
            )
        if self.is_sql(policy.hook):
            return _run_sql_hook(tables, policy.hook, as_of)
        return retention.apply_policy(txn, tables, policy, as_of)


def _apply_function_hook(
    txn: Transaction, tables: TieredTable, hook: Hook, as_of: datetime
) -> RetentionResult:
    """Run a hook and write its result. The hook's author owns the archive, so its creation is not reported."""
    retention.require_source(tables)
    retention.provision(txn, tables)
    live_snapshot = tables.live.snapshot()
    try:
        result = hook(
            Tiers(live_snapshot.rows, retention.read_tiers(tables).archive), as_of
        )
    except Exception as error:
        raise RetentionError(
            "HOOK_FAILED", str(error) or type(error).__name__
        ) from error
    if isinstance(result, Marking):
        return _store_marking(txn, tables, live_snapshot, result, as_of)
    return _store_split(txn, tables, live_snapshot, Split(*result), as_of)


def _store_marking(
    txn: Transaction,
    tables: TieredTable,
    live_snapshot: Snapshot,
    marking: Marking,
    as_of: datetime,
) -> RetentionResult:
    affected_snapshot = live_snapshot.holding(
        lambda df: marking.enrich(df).filter(marking.moves)
    )
    if not affected_snapshot.files:
        return RetentionResult()
    row_struct = struct(*map(quoted, affected_snapshot.rows.columns)).alias("row")
    flagged_df = txn.pin(
        marking.enrich(affected_snapshot.rows).select(
            row_struct, marking.moves.eqNullSafe(True).alias("moves")
        )
    )
    output_count, moved_count, input_count = count_rows_per_df(
        [flagged_df, flagged_df.filter("moves"), affected_snapshot.rows]
    )
    if output_count != input_count:
        raise RetentionError(
            "HOOK_FAILED", f"the hook made {output_count} rows out of {input_count}"
        )
    retention.append_to_archive(
        txn, tables, flagged_df.filter("moves").select("row.*"), as_of
    )
    txn.replace(affected_snapshot, flagged_df.filter("NOT moves").select("row.*"))
    return RetentionResult(moved_rows=moved_count)


def _store_split(
    txn: Transaction,
    tables: TieredTable,
    live_snapshot: Snapshot,
    split: Split,
    as_of: datetime,
) -> RetentionResult:
    """Stage the kept and moved rows, and raise if together they have more copies of a row than the live table."""
    require_compatible_schema(
        live_snapshot.definition.schema, split.kept.schema, "what the hook keeps"
    )
    archive_write = retention.append_to_archive(txn, tables, split.moved, as_of)
    live_write = txn.replace(live_snapshot, split.kept)
    txn.stage()

    def hash_rows(df: DataFrame, label: str) -> DataFrame:
        row_json = to_json(
            struct(*map(quoted, live_snapshot.rows.columns)), MICROSECOND_JSON_OPTIONS
        )
        aligned_df = df.to(archive_write.definition.schema.toNullable())
        return aligned_df.select(
            unhex(md5(row_json)).alias("digest"), lit(label).alias("part")
        )

    dfs_by_label = {
        "stored": live_snapshot.rows,
        "kept": live_write.staged(),
        "moved": archive_write.staged(),
    }
    digest_counts_df = (
        reduce(DataFrame.union, map(hash_rows, dfs_by_label.values(), dfs_by_label))
        .groupBy("digest")
        .agg(*[count_if(col("part") == label).alias(label) for label in dfs_by_label])
    )
    sum_exprs = [f"coalesce(sum({label}), 0)" for label in dfs_by_label]
    input_count, kept_count, moved_count, duplicated_count = (
        digest_counts_df.selectExpr(
            *sum_exprs, "count_if(stored > 0 AND kept + moved > stored)"
        ).first()
    )
    if duplicated_count or kept_count + moved_count > input_count:
        raise RetentionError(
            "HOOK_FAILED",
            "the hook returned rows more often than the live table has them",
        )
    return RetentionResult(moved_count, input_count - kept_count - moved_count)


def _run_sql_hook(
    tables: TieredTable, statements: str, as_of: datetime
) -> RetentionResult:
    """Run a SQL hook. It writes directly, so it cannot be rolled back and its row counts are unknown.

    Unqualified table names resolve against the live table's database. The SQL can also use ``:as_of``,
    ``IDENTIFIER(:live)``, ``IDENTIFIER(:archive)`` and the strings ``:live_database`` and ``:live_name``.
    """
    retention.require_source(tables)
    parameters = {
        "as_of": timestamp_ntz_lit(as_of),
        "live": tables.live.sql,
        "archive": tables.archive.sql,
        "live_database": tables.live.database,
        "live_name": tables.live.name,
    }
    terminator = "" if _TRAILING_SEMICOLON.search(statements) else ";"
    session = create_isolated_session(tables.live.spark, tables.live.database)
    try:
        session.sql(f"BEGIN\n{statements}\n{terminator}END", args=parameters)
    finally:
        for table in filter(Table.exists, (tables.live, tables.archive)):
            table.refresh()
    return RetentionResult(moved_rows=None, purged_rows=None)
