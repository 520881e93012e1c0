"""Maintain SCD Type 2 history for any keyed table.

A version is a row valid over the half-open interval ``[valid_from, valid_to)``. It is open (current)
while ``valid_to`` equals ``OPEN_END_TIMESTAMP``. Every insert or update creates a version, even if
no values change; a delete only closes one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from ebbline.functions.clock import OPEN_END_TIMESTAMP, timestamp_ntz_lit
from ebbline.operators.skew import SlicedWindow, lookup_join, min_after

INSERT = "INSERT"
DELETE = "DELETE"


@dataclass(frozen=True)
class ChangeFeed:
    """Column names of a CDC feed in which each row also carries the record's after-image.

    A key's changes are ordered by ``time``, then ``sequence``. Rows with equal ``sequence`` are
    duplicates. An ``operation`` of exactly ``DELETE`` deletes the record; any other is an upsert.
    """

    keys: tuple[str, ...]
    time: str = "committed_at"
    sequence: str = "change_seq"
    operation: str = "op"

    @property
    def order(self) -> list[str]:
        """The columns that order a key's changes."""
        return [self.time, self.sequence]

    def is_delete(self) -> Column:
        """Return whether a change is a delete; never null."""
        return col(self.operation).eqNullSafe(DELETE)

    def records(self, changes: DataFrame) -> DataFrame:
        """Drop the CDC metadata columns."""
        return changes.drop(self.time, self.sequence, self.operation)

    def _one_per_key(
        self, changes: DataFrame, agg_func: Callable[[Column, Column], Column]
    ) -> DataFrame:
        change = agg_func(struct(*changes.columns), struct(*self.order)).alias(
            "_change"
        )
        return changes.groupBy(*self.keys).agg(change).select("_change.*")

    def first_changes(self, changes: DataFrame) -> DataFrame:
        """Return each key's earliest change. Partial aggregation reduces hot keys before the shuffle."""
        return self._one_per_key(changes, min_by)

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return each key's latest change, which fully determines its current state."""
        return self._one_per_key(changes, max_by)

    def first_times(self, changes: DataFrame, output_column: str) -> DataFrame:
        """Return each changed key with its earliest change timestamp in ``output_column``."""
        return changes.groupBy(*self.keys).agg(F.min(self.time).alias(output_column))


POLICY_FEED = ChangeFeed(keys=("policy_id",))


def is_current_version() -> Column:
    """Return whether a version is current."""
    return col("valid_to") == timestamp_ntz_lit(OPEN_END_TIMESTAMP)


def open_versions(df: DataFrame, valid_from: Column) -> DataFrame:
    """Create an open version of each row, starting at ``valid_from``."""
    return df.withColumns(
        {"valid_from": valid_from, "valid_to": timestamp_ntz_lit(OPEN_END_TIMESTAMP)}
    )


def close_versions(
    history: DataFrame,
    end_times: DataFrame,
    keys: Sequence[str],
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Close all open versions of the keys in ``end_times``, which has one ``ended_at`` per key.

    Already closed versions, the bulk of a history, bypass the join. See ``lookup_join`` for ``heavy``.
    """
    joined = lookup_join(
        history.filter(is_current_version()),
        end_times.select(*keys, "ended_at"),
        keys,
        heavy=heavy,
    )
    updated = joined.withColumn("valid_to", coalesce("ended_at", "valid_to")).drop(
        "ended_at"
    )
    return history.filter(~is_current_version()).unionByName(updated)


def build_initial_versions(
    history: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Build an open version from the first insert of each key that has no history yet."""
    first_inserts = feed.first_changes(changes.filter(col(feed.operation) == INSERT))
    new_records = first_inserts.join(
        history.select(*feed.keys).distinct(), list(feed.keys), "anti"
    )
    return feed.records(open_versions(new_records, col(feed.time)))


def build_versions_from_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build versions from a change log, retaining each one's sequence number.

    A version ends at its key's next change, so deletes are filtered out only after end times have
    been computed.
    """
    window = SlicedWindow.measure(changes, feed.keys, feed.order)
    return (
        window.scan(window.distinct(changes), {"_next": min_after(col(feed.time))})
        .filter(~feed.is_delete())
        .withColumns(
            {
                "valid_from": col(feed.time),
                "valid_to": coalesce("_next", timestamp_ntz_lit(OPEN_END_TIMESTAMP)),
            }
        )
        .drop("_next", feed.time, feed.operation)
    )


def flag_late_changes(
    history: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Deduplicate changes and set ``is_late`` on those older than their key's latest history event."""
    last_event_time = greatest(
        "valid_from", when(~is_current_version(), col("valid_to"))
    )
    watermarks = history.groupBy(*feed.keys).agg(
        F.max(last_event_time).alias("_boundary")
    )
    return (
        lookup_join(changes.distinct(), watermarks, feed.keys, like=changes)
        .withColumn("is_late", (col(feed.time) < col("_boundary")).eqNullSafe(True))
        .drop("_boundary")
    )


def get_affected_boundaries(
    history: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the start and end times, as ``at``, of versions extending past their key's first change."""
    intervals = history.select(*feed.keys, "valid_from", "valid_to")
    return (
        lookup_join(intervals, feed.first_times(changes, "_first"), feed.keys, "inner")
        .filter("greatest(valid_from, valid_to) > _first")
        .select(*feed.keys, explode(array("valid_from", "valid_to")).alias("at"))
    )


def build_timeline(
    boundaries: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Merge each key's version boundaries and changes into one timeline with lookahead columns.

    Each point has a key, ``at`` and a sequence number. The sequence number is null for boundaries,
    so they sort before changes with the same timestamp. ``next_change`` and ``next_point`` are the
    timestamps of the following change and point. This avoids a range join between versions and
    changes, which is quadratic per key.
    """
    events = changes.select(*feed.keys, col(feed.time).alias("at"), feed.sequence)
    points = events.unionByName(boundaries, allowMissingColumns=True)
    window = SlicedWindow.measure(points, feed.keys, ["at", feed.sequence])
    timestamp = col("at")
    return window.scan(
        window.distinct(points),
        {
            "next_change": min_after(when(col(feed.sequence).isNotNull(), timestamp)),
            "next_point": min_after(timestamp),
        },
    )


def with_cut_times(
    history: DataFrame, timeline: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Add ``cut_at``, the timestamp of the first change within each version's interval, or null."""
    is_boundary_before_change = (
        col(feed.sequence).isNull() & col("next_change").isNotNull()
    )
    next_changes = timeline.filter(is_boundary_before_change).select(
        *feed.keys, col("at").alias("valid_from"), col("next_change").alias("cut_at")
    )
    return lookup_join(history, next_changes, [*feed.keys, "valid_from"]).withColumn(
        "cut_at", expr("if(cut_at < valid_to, cut_at, NULL)")
    )


def build_versions_from_timeline(
    changes: DataFrame, timeline: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Build one version per non-delete change, valid until the next point on the timeline."""
    intervals = timeline.filter(col(feed.sequence).isNotNull()).select(
        feed.sequence,
        col("at").alias("valid_from"),
        least("next_point", timestamp_ntz_lit(OPEN_END_TIMESTAMP)).alias("valid_to"),
    )
    return feed.records(
        changes.filter(~feed.is_delete()).distinct().join(intervals, feed.sequence)
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Apply upserts and deletes to a snapshot that has one row per key."""
    latest_changes = feed.last_changes(changes)
    unchanged = snapshot.join(
        changes.select(*feed.keys).distinct(), list(feed.keys), "anti"
    )
    return unchanged.unionByName(feed.records(latest_changes.filter(~feed.is_delete())))
