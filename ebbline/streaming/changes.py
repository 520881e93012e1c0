"""Apply a change data capture (CDC) feed to an SCD Type 2 history or a current-state table.

The resulting tables are the same regardless of out-of-order or duplicate delivery.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ebbline.functions.names import quoted
from ebbline.operators import history
from ebbline.operators.history import DELETE, ChangeFeed
from ebbline.operators.skew import lookup_join
from ebbline.sources.changes import Transaction
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import Table

_SETTLED = "settled"


@dataclass(frozen=True)
class HistoryWriter:
    """Maintains the SCD Type 2 table ``versions`` from micro-batches of a change feed.

    Each version carries the sequence number of its change. Deletes produce no version, but may have to
    close the version of a late-arriving change, so their keys and timestamps are stored in ``deletes``.
    """

    feed: ChangeFeed
    versions: Table
    deletes: Table

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        if self.versions.exists():
            self._merge(txn, batch_df)
            return
        versions_df = history.build_versions_from_changes(batch_df, self.feed)
        for table, df, date_col in (
            (self.versions, versions_df, "valid_to"),
            (self.deletes, self._deletes_in(batch_df), self.feed.time),
        ):
            by_month = Partitioning.calendar(date_col)
            txn.append(table, by_month.cluster(df), by_month)

    def _deletes_in(self, changes_df: DataFrame) -> DataFrame:
        deletes_df = changes_df.filter(self.feed.is_delete())
        return deletes_df.select(*self.feed.keys, *self.feed.order).distinct()

    def _merge(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Rebuild each key's history from its earliest change in the batch and upsert the changed versions."""
        feed = self.feed
        min_time = batch_df.agg(F.min(feed.time)).collect()[0][0]
        if min_time is None:
            return
        versions = self.versions.snapshot(
            lambda partitioning: partitioning.between("valid_to", first=min_time)
        )
        deletes = self.deletes.snapshot(
            lambda partitioning: partitioning.between(feed.time, first=min_time)
        )
        existing_df = txn.pin(
            self._changes_at_stake(versions.rows, deletes.rows, batch_df)
        )
        new_df = txn.pin(batch_df.distinct().join(existing_df, feed.sequence, "anti"))
        if new_df.isEmpty():
            return

        rebuilt_df = history.build_versions_from_changes(
            existing_df.unionByName(new_df, allowMissingColumns=True), feed
        )
        changed_df = txn.pin(
            rebuilt_df.filter("NOT valid_to <=> _stored_to").drop("_stored_to")
        )
        stale_files = versions.holding(
            lambda df: df.join(changed_df, feed.sequence, "semi")
        )
        unchanged_df = stale_files.rows.join(changed_df, feed.sequence, "anti")
        txn.replace(
            stale_files,
            self.versions.partitioning.cluster(unchanged_df.unionByName(changed_df)),
        )
        txn.append(
            self.deletes, self.deletes.partitioning.cluster(self._deletes_in(new_df))
        )

    def _changes_at_stake(
        self, versions_df: DataFrame, deletes_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Convert the stored versions and deletes that the batch may affect back into change records.

        A version keeps its ``valid_to`` as ``_stored_to``. Records that ended before their key's earliest
        incoming change are skipped, since they can neither be truncated by a new change nor follow one.
        """
        feed = self.feed
        stored_df = versions_df.withColumnsRenamed(
            {"valid_from": feed.time, "valid_to": "_stored_to"}
        ).unionByName(
            deletes_df.withColumn(feed.operation, lit(DELETE)), allowMissingColumns=True
        )
        return (
            lookup_join(
                stored_df, feed.first_times(batch_df, "_oldest"), feed.keys, "inner"
            )
            .filter(coalesce("_stored_to", feed.time) >= col("_oldest"))
            .drop("_oldest")
        )


@dataclass(frozen=True)
class CurrentStateWriter:
    """Maintains the merge-on-read view ``current``: the latest change per key, excluding deleted keys.

    Each batch appends its latest change per key to the table ``changes``. Once the appended rows exceed
    ``settle_share`` of the compacted (settled) rows, the table is compacted to one row per key, which
    bounds write amplification. A deleted key keeps a tombstone so that an older, late-arriving change
    cannot restore it. ``prepare`` is applied to the changes before they are written.
    """

    feed: ChangeFeed
    current: Table
    changes: Table
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    settle_share: float = 0.5

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        incoming_df = self.prepare(self.feed.last_changes(batch_df))
        if not self.changes.exists():
            txn.append(
                self.changes,
                incoming_df.withColumn(_SETTLED, lit(True)),
                Partitioning.by(_SETTLED),
            )
            txn.create_view(self.current, self._current_sql(incoming_df.columns))
            return
        counts = dict(self.changes.rows_with_file().groupBy(_SETTLED).count().collect())
        if counts.get(False, 0) <= self.settle_share * counts.get(True, 0):
            txn.append(self.changes, incoming_df.withColumn(_SETTLED, lit(False)))
        else:
            snapshot = self.changes.snapshot()
            compacted_df = self.feed.last_changes(
                snapshot.rows.drop(_SETTLED).unionByName(incoming_df)
            )
            txn.replace(snapshot, compacted_df.withColumn(_SETTLED, lit(True)))

    def _current_sql(self, column_names: list[str]) -> str:
        """Build the view's SQL. Only keys with uncompacted changes are aggregated at read time."""
        feed, table = self.feed, self.changes.sql
        columns, keys, order = (
            ", ".join(map(quoted, cols))
            for cols in (column_names, feed.keys, feed.order)
        )
        key_condition = " AND ".join(
            f"recent.{quoted(key)} <=> stored.{quoted(key)}" for key in feed.keys
        )
        has_uncompacted = f"EXISTS (SELECT 1 FROM {table} recent WHERE NOT recent.{_SETTLED} AND {key_condition})"
        return f"""
            SELECT * FROM (
                SELECT {columns} FROM {table} stored WHERE NOT {has_uncompacted}
                UNION ALL
                SELECT latest.* FROM (
                    SELECT max_by(struct({columns}), struct({order})) AS latest
                    FROM {table} stored WHERE {has_uncompacted} GROUP BY {keys}
                )
            ) WHERE NOT {quoted(feed.operation)} <=> '{DELETE}'
        """
