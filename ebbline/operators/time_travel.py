"""Point-in-time queries on SCD Type 2 history tables.

Real-world histories contain duplicate, overlapping, reversed and zero-length validity intervals. When
several versions of a key are valid at once, the one with the latest ``valid_from`` takes precedence.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_set,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    rank,
    struct,
    when,
)

from ebbline.functions.clock import timestamp_ntz_lit, micros_between
from ebbline.operators.skew import SlicedWindow, lookup_join, max_before
from ebbline.sources.scratch import pin

# Days packed into each 64-bit bitmask, leaving room for the sign bit and a carry.
_DAYS_PER_WORD = 62


def as_of(history_df: DataFrame, keys: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return a snapshot of the table at ``timestamp``, including each version's ``valid_from``.

    Spark applies the rank limit before shuffling by key, so for a key with many overlapping versions
    each task shuffles only the latest.
    """
    as_of_ts = timestamp_ntz_lit(timestamp)
    active_df = history_df.filter(
        (col("valid_from") <= as_of_ts) & (col("valid_to") > as_of_ts)
    )
    latest_first = Window.partitionBy(*keys).orderBy(desc("valid_from"))
    return (
        active_df.drop("valid_to")
        .distinct()
        .withColumn("_rank", rank().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def count_daily_keys(
    history_df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """For each ``report_day`` and named condition, count the keys with a matching version valid at midnight.

    The days a version covers are encoded as bitmasks. A bitwise OR per key merges overlapping versions
    before the shuffle, and keys with identical bitmasks are counted together before exploding to days.
    """
    num_days = (last_day - first_day).days + 1
    bitmask_counts_df = (
        _with_day_bitmask(history_df, first_day, num_days)
        .groupBy(*keys, "_offset")
        .agg(
            *[
                bit_or(when(condition, col("_bits"))).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("_offset", *conditions)
        .count()
    )
    daily_df = bitmask_counts_df.withColumn(
        "_bit", expr(f"explode(sequence(0, {_DAYS_PER_WORD - 1}))")
    ).selectExpr(
        "_offset + _bit AS day",
        *[f"count * getbit({name}, _bit) AS {name}" for name in conditions],
    )
    calendar_df = history_df.sparkSession.range(0, num_days, 1, 1).selectExpr(
        "int(id) AS day"
    )
    return (
        daily_df.filter(col("day") < num_days)
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(date_add(lit(first_day), col("day")).alias("report_day"))
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in conditions])
    )


def _with_day_bitmask(
    history_df: DataFrame, first_day: date, num_days: int
) -> DataFrame:
    """Explode versions into bitmask words; bit n of ``_bits`` is set if the version covers day ``_offset + n``."""

    def ceil_to_day_index(timestamp_col: str) -> Column:
        day_before = (col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")).cast("date")
        return datediff(day_before, lit(first_day)) + 1

    def mask_days_before(day_col: str) -> Column:
        return expr(
            f"shiftleft(1L, least(greatest({day_col} - _offset, 0), {_DAYS_PER_WORD})) - 1"
        )

    offsets = expr(
        f"sequence(_from - _from % {_DAYS_PER_WORD}, _to - 1, {_DAYS_PER_WORD})"
    )
    return (
        history_df.withColumn(
            "_from", greatest(ceil_to_day_index("valid_from"), lit(0))
        )
        .withColumn("_to", least(ceil_to_day_index("valid_to"), lit(num_days)))
        .filter("_from < _to")
        .withColumn("_offset", explode(offsets))
        .withColumn("_bits", mask_days_before("_to") - mask_days_before("_from"))
    )


def point_in_time_join(
    events_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Enrich each event with the ``valid_from`` and ``columns`` of the version valid at its ``time_col``.

    The added columns are null if no version matches. Ties on ``valid_from`` are broken by the
    greatest values in ``columns``.

    A range join is quadratic on a skewed key, so versions and events are unioned into one timeline
    and each event takes the most recently started version as its candidate. The candidate is correct
    unless it has expired while a longer, enclosing version is still valid; only those few events
    fall back to ``_find_covering_versions``.
    """
    versions_df = history_df.filter("valid_from < valid_to").select(
        *keys,
        col("valid_from").alias("_at"),
        lit(False).alias("_asks"),
        struct("valid_from", *columns, "valid_to").alias("_version"),
    )
    event_times_df = events_df.select(
        *keys, col(time_col).alias("_at"), lit(True).alias("_asks")
    ).dropna()
    timeline_df = versions_df.unionByName(event_times_df, allowMissingColumns=True)
    window = SlicedWindow.measure(timeline_df, keys, ["_at", "_asks"])
    version = col("_version")
    valid_to = col("_version.valid_to")
    candidates_df = pin(
        window.scan(
            window.merge_ties(
                timeline_df,
                F.max(version).alias("_best"),
                F.max(valid_to).alias("_end"),
            ),
            {
                "_answer": max_before(col("_best")),
                "_covered_to": max_before(col("_end")),
            },
        )
        .filter("_asks AND _at < _covered_to")
        .select(*keys, "_at", "_answer")
    )
    matched_df = candidates_df.filter("_at < _answer.valid_to")
    unresolved_df = candidates_df.filter("_at >= _answer.valid_to").drop("_answer")
    if not unresolved_df.isEmpty():
        matched_df = matched_df.unionByName(
            _find_covering_versions(
                unresolved_df, versions_df.drop("_at", "_asks"), keys
            )
        )
    lookup_df = matched_df.select(*keys, col("_at").alias(time_col), "_answer.*").drop(
        "valid_to"
    )
    return lookup_join(events_df, lookup_df, [*keys, time_col])


def _ticks(column: str) -> Column:
    """Convert to microseconds since year 1, so that every timestamp is a non-negative 59-bit integer."""
    return micros_between(timestamp_ntz_lit(datetime.min), col(column))


def _interval_tree_position(ticks_col: str) -> list[str]:
    """Return SQL for a timestamp's half-block at ``_level`` and a sort key ascending toward the block midpoint."""
    half_block = f"shiftright({ticks_col}, _level)"
    return [
        f"{half_block} AS _half",
        f"if({half_block} % 2 = 0, {ticks_col}, -{ticks_col}) AS _place",
    ]


def _find_covering_versions(
    event_times_df: DataFrame, versions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the greatest ``_version`` valid at each distinct timestamp ``_at``, even if versions are nested.

    This is an interval tree stabbing query implemented as one ordered scan. Time is divided into
    aligned blocks of 2, 4, 8... microseconds, and each version is assigned to the smallest block that
    contains it, so it always covers that block's midpoint. Scanning from either edge of the block to
    the midpoint, versions become valid but never expire, so a running maximum yields the greatest.
    Each timestamp probes one block at every level used by its key's versions and keeps the maximum.
    """
    time_bounds_df = event_times_df.groupBy(*keys).agg(
        F.min("_at").alias("_min"), F.max("_at").alias("_max")
    )
    intervals_df = pin(
        lookup_join(versions_df, time_bounds_df, keys, "inner")
        .filter("_version.valid_from <= _max AND _version.valid_to > _min")
        .select(
            *keys,
            "_version",
            _ticks("_version.valid_from").alias("_first"),
            (_ticks("_version.valid_to") - 1).alias("_last"),
        )
        .withColumn("_level", expr("length(bin(_first ^ _last)) - 1"))
    )
    endpoints_df = intervals_df.withColumn(
        "_edge", explode(array("_first", "_last"))
    ).selectExpr(
        *keys, "_level", *_interval_tree_position("_edge"), "false AS _asks", "_version"
    )
    levels_df = intervals_df.groupBy(*keys).agg(collect_set("_level").alias("_levels"))
    probes_df = (
        lookup_join(event_times_df, levels_df, keys, "inner")
        .select(
            *keys,
            "_at",
            _ticks("_at").alias("_ticks"),
            explode("_levels").alias("_level"),
        )
        .selectExpr(
            *keys, "_level", *_interval_tree_position("_ticks"), "true AS _asks", "_at"
        )
    )
    points_df = pin(probes_df.unionByName(endpoints_df, allowMissingColumns=True))
    window = SlicedWindow.measure(
        points_df, [*keys, "_level", "_half"], ["_place", "_asks"]
    )
    merged_df = window.merge_ties(
        points_df, *[F.max(name).alias(name) for name in ("_version", "_at")]
    )
    return (
        window.scan(merged_df, {"_answer": max_before(col("_version"))})
        .filter("_asks AND _answer IS NOT NULL")
        .groupBy(*keys, "_at")
        .agg(F.max("_answer").alias("_answer"))
    )
