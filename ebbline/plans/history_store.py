"""Maintain an SCD Type 2 history table.

The table is partitioned by the year of ``valid_to``, so all open versions share one partition. A
normal change rewrites only that partition and appends newly closed versions to the year they end in.
An existing table keeps its own partitioning: monthly or daily partitions make late-arriving changes
cheaper to apply, and an unpartitioned table is supported but is rewritten in full.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from ebbline.functions.clock import OPEN_END_TIMESTAMP
from ebbline.operators import history, history_audit
from ebbline.operators.history import ChangeFeed
from ebbline.operators.skew import lookup_join
from ebbline.sources.changes import Transaction
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import Snapshot, Table

HISTORY_LAYOUT = Partitioning.calendar("valid_to", "year")


@dataclass(frozen=True)
class ProcessedChangeLog:
    """Track the processed changes of a feed so that redelivery is idempotent.

    ``applied`` stores the key, timestamp and sequence number of each applied change.
    ``rejected`` stores the full record of each rejected change.
    """

    feed: ChangeFeed
    applied: Table
    rejected: Table

    def unseen(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes that have not been applied or rejected yet."""
        if not self.applied.exists():
            return changes_df
        sequence_col = self.feed.sequence
        processed_df = (
            self.applied.read()
            .select(sequence_col)
            .union(self.rejected.read().select(sequence_col))
        )
        return lookup_join(changes_df, processed_df, [sequence_col], "anti")

    def settle(self, txn: Transaction, flagged_df: DataFrame) -> DataFrame:
        """Log deduplicated changes as applied or rejected based on ``is_late``, and return those to apply."""
        flagged_df = txn.pin(flagged_df)
        accepted_df = flagged_df.filter("NOT is_late").drop("is_late")
        txn.append(self.rejected, flagged_df.filter("is_late").drop("is_late"))
        txn.append(self.applied, accepted_df.select(*self.feed.keys, *self.feed.order))
        return accepted_df


@dataclass(frozen=True)
class HistoryStore:
    """The SCD Type 2 history of a table whose rows are identified by ``keys``."""

    table: Table
    keys: Sequence[str]

    def open_partition(self) -> Snapshot:
        """Return a snapshot of the partition that contains the open versions."""
        return self.table.snapshot(
            lambda partitioning: partitioning.between(
                "valid_to", first=OPEN_END_TIMESTAMP
            )
        )

    def insert(self, txn: Transaction, df: DataFrame, effective_at: Column) -> None:
        """Open a version for each new row without reading or rewriting existing versions."""
        txn.append(self.table, history.open_versions(df, effective_at), HISTORY_LAYOUT)

    def update(self, txn: Transaction, df: DataFrame, effective_at: Column) -> None:
        """Close each updated row's open versions and open a new version at the same timestamp."""
        end_times_df = df.select(*self.keys, effective_at.alias("ended_at"))
        self._close(txn, end_times_df, history.open_versions(df, effective_at))

    def delete(self, txn: Transaction, df: DataFrame, effective_at: Column) -> None:
        """Close each deleted row's open versions."""
        self._close(txn, df.select(*self.keys, effective_at.alias("ended_at")))

    def resync(
        self, txn: Transaction, source_df: DataFrame, effective_at: Column
    ) -> None:
        """Reconcile the open versions with ``source_df``, a full snapshot of the current table.

        Any out-of-band changes to the table are versioned as of ``effective_at``.
        """
        mismatches_df = history_audit.reconcile(
            source_df, self.open_partition().rows, self.keys
        )
        stale_keys_df = txn.pin(mismatches_df.select(*self.keys))
        new_versions_df = history.open_versions(
            source_df.join(stale_keys_df, list(self.keys), "semi"), effective_at
        )
        self._close(
            txn, stale_keys_df.withColumn("ended_at", effective_at), new_versions_df
        )

    def insert_new_keys(
        self, txn: Transaction, changes_df: DataFrame, feed: ChangeFeed
    ) -> None:
        """Apply only the first insert for each key that has no history yet."""
        txn.append(
            self.table,
            history.build_initial_versions(self.table.read(), changes_df, feed),
        )

    def extend(self, txn: Transaction, changes_df: DataFrame, feed: ChangeFeed) -> None:
        """Extend the history with deduplicated changes, as if they were applied sequentially."""
        versions_df = history.build_versions_from_changes(changes_df, feed).drop(
            feed.sequence
        )
        self._close(txn, feed.first_times(changes_df, "ended_at"), versions_df)

    def merge(
        self, txn: Transaction, changes_df: DataFrame, change_log: ProcessedChangeLog
    ) -> None:
        """Like ``extend``, but skip processed changes and reject those older than their key's last event."""
        flagged_df = history.flag_late_changes(
            self.table.read(), change_log.unseen(changes_df), change_log.feed
        )
        self.extend(txn, change_log.settle(txn, flagged_df), change_log.feed)

    def weave(self, txn: Transaction, changes_df: DataFrame, feed: ChangeFeed) -> None:
        """Apply changes regardless of how late they arrive, truncating the versions they fall within."""
        snapshot = self.table.snapshot()
        boundaries_df = txn.pin(
            history.get_affected_boundaries(snapshot.rows, changes_df, feed)
        )
        timeline_df = txn.pin(history.build_timeline(boundaries_df, changes_df, feed))
        affected_snapshot = snapshot.holding(
            lambda df: history.with_cut_times(df, timeline_df, feed).filter(
                "cut_at IS NOT NULL"
            )
        )
        truncated_df = (
            history.with_cut_times(affected_snapshot.rows, timeline_df, feed)
            .withColumn("valid_to", coalesce("cut_at", "valid_to"))
            .drop("cut_at")
        )
        txn.replace(affected_snapshot, truncated_df)
        txn.append(
            self.table,
            history.build_versions_from_timeline(changes_df, timeline_df, feed),
        )

    def _close(
        self,
        txn: Transaction,
        end_times_df: DataFrame,
        new_versions_df: DataFrame | None = None,
    ) -> None:
        open_snapshot = self.open_partition()
        versions_df = history.close_versions(
            open_snapshot.rows, end_times_df, self.keys
        )
        txn.replace(
            open_snapshot,
            (
                versions_df
                if new_versions_df is None
                else versions_df.unionByName(new_versions_df)
            ),
        )
