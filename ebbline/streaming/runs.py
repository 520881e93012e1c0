"""Monitor retention runs from their stream of status reports, tolerating late and duplicate reports."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ebbline.operators import run_analysis
from ebbline.operators.skew import equi_join
from ebbline.sources.changes import Transaction
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import Table
from ebbline.streaming.sink import rebalance_by_partition, get_affected_partitions

# The partition column of the stuck-run tables.
RUN_RANGE = "run_range"

# Candidate numbers of adjacent ranges per partition. The largest yields at most two partitions for any ids.
_SPANS = tuple(8**exponent for exponent in range(22))

# A batch may write to _MIN_PARTITION_LIMIT partitions, or more if they average _ATTEMPTS_PER_PARTITION attempts.
_MIN_PARTITION_LIMIT = 64
_ATTEMPTS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class HealthCounter:
    """Maintains hourly counts of started, completed and failed attempts in ``hours``.

    ``counted`` tracks the reports already counted, for deduplication. A duplicate has the same timestamp
    as its original, so a batch is checked only against the daily partitions that its reports fall into.
    """

    hours: Table
    counted: Table

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        key_cols = ["outcome_id", "reported_at"]
        by_day = Partitioning.calendar("reported_at", "day")
        counted = get_affected_partitions(
            txn, self.counted, batch_df.select(*key_cols), by_day
        )
        reports_df = batch_df.select(*key_cols, "state", "archive_created").distinct()
        new_df = txn.pin(reports_df.join(counted.rows, "outcome_id", "anti"))
        txn.append(
            self.counted, rebalance_by_partition(new_df.select(*key_cols), by_day)
        )

        increments_df = run_analysis.compute_hourly_health(new_df)
        hours = get_affected_partitions(
            txn, self.hours, increments_df, Partitioning.calendar("hour_start")
        )
        sums = [F.sum(name).alias(name) for name in run_analysis.HEALTH_COUNT_COLUMNS]
        txn.replace(
            hours,
            hours.rows.unionByName(increments_df).groupBy("hour_start").agg(*sums),
        )


@dataclass(frozen=True)
class StuckRunDetector:
    """Records in ``findings`` the attempts that have no start, have no end, or ran longer than ``limit``.

    A late report can create or retract a finding, so each batch's timestamps are appended to
    ``attempts``. Both tables are partitioned by ranges of ``runs_per_folder`` consecutive run ids; this
    value must not change. A batch that is sparse across many ranges writes each group of 8, 64, 512, ...
    ranges to the partition of the group's first range, so the file count scales with the batch size
    rather than the spread of its ids. A batch reads only the partitions that may contain its ranges, and
    rewrites only the ``findings`` files that contain its own attempts.
    """

    findings: Table
    attempts: Table
    limit: timedelta = timedelta(hours=1)
    runs_per_folder: int = 100

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        by_range = Partitioning.by(RUN_RANGE)
        run_range = expr(f"coalesce(run_id, 0) DIV {self.runs_per_folder}")
        attempts_df = txn.pin(
            run_analysis.merge_attempts(run_analysis.reports_to_attempts(batch_df))
        )
        span, partitions = _choose_partitions(attempts_df, run_range)
        partition_expr = _floor_to_span(run_range, span)
        predicate = _overlapping_partitions_filter(partitions, span)
        incoming_df = attempts_df.withColumn(RUN_RANGE, partition_expr)
        existing = get_affected_partitions(
            txn, self.attempts, incoming_df, by_range, predicate
        )
        txn.append(self.attempts, rebalance_by_partition(incoming_df, by_range))

        def join_batch(df: DataFrame, how: str = "semi") -> DataFrame:
            return equi_join(
                df, incoming_df, run_analysis.ATTEMPT_KEY, how, nulls_match=True
            )

        merged_df = run_analysis.merge_attempts(
            join_batch(existing.rows).unionByName(incoming_df)
        )
        stuck_df = run_analysis.stuck_attempts(merged_df, self.limit).withColumn(
            RUN_RANGE, partition_expr
        )
        template_df = incoming_df.withColumn("problem", lit(None).cast("string"))
        stale = get_affected_partitions(
            txn, self.findings, template_df, by_range, predicate
        ).holding(join_batch)
        txn.replace(
            stale,
            rebalance_by_partition(
                join_batch(stale.rows, "anti").unionByName(stuck_df), by_range
            ),
        )


def _floor_to_span(run_range: Column, span: int) -> Column:
    """Round down to a multiple of ``span``, which must be a power of two."""
    return run_range.bitwiseAND(-span)


def _choose_partitions(
    attempts_df: DataFrame, run_range: Column
) -> tuple[int, list[int]]:
    """Return the smallest span that keeps the attempts within the partition limit, and its partition values."""
    max_partitions = max(
        _MIN_PARTITION_LIMIT, attempts_df.count() // _ATTEMPTS_PER_PARTITION
    )
    partitions: list[int] = []
    for span in _SPANS:
        # The partition values already collected can rule out a span without rescanning the attempts.
        if len({partition & -span for partition in partitions}) > max_partitions:
            continue
        partitions = [
            row[0]
            for row in attempts_df.select(_floor_to_span(run_range, span))
            .distinct()
            .take(max_partitions + 1)
        ]
        if len(partitions) <= max_partitions:
            break
    return span, partitions


def _overlapping_partitions_filter(partitions: list[int], span: int) -> Column:
    """Build a predicate for the partitions to which batches of any span may have written the same runs."""
    partition_col = col(RUN_RANGE)
    is_enclosing = partition_col.isin(
        sorted({value & -other_span for value in partitions for other_span in _SPANS})
    )
    return (
        is_enclosing
        if span == 1
        else is_enclosing | _floor_to_span(partition_col, span).isin(partitions)
    )
