"""Archival that involves related data: retention holds, parent-child groups and summary tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, lit

from ebbline.operators.rules import Rule
from ebbline.operators.skew import lookup_join
from ebbline.operators.tiering import add_archive_timestamp
from ebbline.plans import retention
from ebbline.plans.binding import bind_table
from ebbline.sources.changes import Transaction
from ebbline.sources.tables import Snapshot, Table, TieredTable


def archive_unless_held(
    txn: Transaction, tables: TieredTable, rule: Rule, holds: DataFrame, as_of: datetime
) -> None:
    """Archive the due rows that have no match in ``holds``, using all its columns as the join key.

    The holds are materialized once, so releasing one mid-run cannot leave a row in both tiers. Null
    keys never match. Only due rows are joined.
    """
    retention.provision(txn, tables)
    due_selection = retention.select_due(txn, tables.live, rule, as_of)
    if not due_selection.taken_rows:
        return
    held_keys_df = txn.pin(holds.distinct()).withColumn("_held", lit(True))
    flagged_df = lookup_join(due_selection.taken, held_keys_df, holds.columns)
    retention.append_to_archive(
        txn, tables, flagged_df.filter("_held IS NULL").drop("_held"), as_of
    )
    txn.replace(
        due_selection.snapshot,
        due_selection.kept.unionByName(flagged_df.filter("_held").drop("_held")),
    )


def archive_whole_groups(
    txn: Transaction,
    parent: TieredTable,
    children: Sequence[TieredTable],
    keys: Sequence[str],
    rule: Rule,
    as_of: datetime,
) -> None:
    """Archive a group of parent rows and its child rows only when all the parent rows are due.

    Rows with a null key belong to no group and stay live.
    """
    parent_snapshot = bind_table(parent.live, rule).snapshot()
    all_due = every(rule.condition(as_of).eqNullSafe(True)).alias("_all_due")
    due_groups_df = txn.pin(
        parent_snapshot.rows.groupBy(*keys)
        .agg(all_due)
        .filter("_all_due")
        .dropna(subset=list(keys))
    )

    def archive_due_groups(tables: TieredTable, snapshot: Snapshot) -> None:
        retention.provision(txn, tables)
        affected_snapshot = snapshot.holding(
            lambda df: lookup_join(df, due_groups_df, keys, "semi")
        )
        if affected_snapshot.files:
            flagged_df = lookup_join(affected_snapshot.rows, due_groups_df, keys)
            due_df = flagged_df.filter("_all_due").drop("_all_due")
            retention.append_to_archive(txn, tables, due_df, as_of)
            txn.replace(
                affected_snapshot,
                flagged_df.filter("_all_due IS NULL").drop("_all_due"),
            )

    for child in children:
        archive_due_groups(child, child.live.snapshot())
    archive_due_groups(parent, parent_snapshot)


def summarize_then_delete(
    txn: Transaction,
    live: Table,
    summary_table: Table,
    rule: Rule,
    summarize: Callable[[DataFrame], DataFrame],
    as_of: datetime,
) -> None:
    """Aggregate the due rows with ``summarize``, then delete them.

    Summary rows are appended with an archive timestamp. A group that spans the cutoff or receives
    late-arriving rows gets one summary row from each run that processed part of it.
    """
    due_selection = retention.select_due(txn, live, rule, as_of)
    if due_selection.taken_rows or not summary_table.exists():
        txn.append(
            summary_table, add_archive_timestamp(summarize(due_selection.taken), as_of)
        )
    txn.delete(due_selection)
