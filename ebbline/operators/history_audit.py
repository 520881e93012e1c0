"""Validate SCD Type 2 history and summarize its column changes and validity periods.

Versions can be heavily skewed towards one key, so every ordered operation uses a ``SlicedWindow``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, struct, when

from ebbline.functions.names import quoted, sql_string_literal
from ebbline.operators.history import is_current_version
from ebbline.operators.skew import SlicedWindow, max_before

INTERVAL = ("valid_from", "valid_to")


def find_interval_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with multiple open intervals, or with any reversed interval, overlap or gap."""
    intervals = history.filter(
        expr("valid_from != valid_to") | is_current_version()
    ).select(*keys, *INTERVAL)
    window = SlicedWindow.measure(intervals, keys, INTERVAL)
    max_previous_end = max_before(expr("if(valid_from < valid_to, valid_to, NULL)"))
    return (
        window.scan(window.distinct(intervals), {"covered_to": max_previous_end})
        .groupBy(*keys)
        .agg(
            count_if(is_current_version()).alias("open_intervals"),
            expr("count_if(valid_to < valid_from) AS reversed_intervals"),
            expr(
                "count_if(valid_from < valid_to AND valid_from < covered_to) AS overlap_count"
            ),
            expr(
                "count_if(valid_from < valid_to AND valid_from > covered_to) AS gap_count"
            ),
        )
        .filter(
            "open_intervals > 1 OR reversed_intervals + overlap_count + gap_count > 0"
        )
    )


def reconcile(
    snapshot: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose open versions do not match their row in ``snapshot`` one-to-one."""
    record = struct(*map(quoted, snapshot.columns))
    current_versions = (
        history.filter(is_current_version())
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("versions"), F.min(record).alias("versioned"))
    )
    mismatch_type = (
        when(col("versions").isNull(), "NO_OPEN_VERSION")
        .when(col("stored").isNull(), "ORPHAN_VERSION")
        .when(col("versions") > 1, "MANY_OPEN")
        .when(col("stored") != col("versioned"), "DIFFERS")
    )
    return (
        snapshot.select(*keys, record.alias("stored"))
        .join(current_versions, list(keys), "full")
        .select(
            *keys,
            mismatch_type.alias("finding"),
            expr("coalesce(versions, 0) AS open_versions"),
        )
        .filter("finding IS NOT NULL")
    )


def find_column_changes(
    history: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per version and tracked column that differs from the key's previous version.

    Values are cast to strings, and ``passthrough_columns`` are taken from the newer version.
    Conflicting versions with the same ``valid_from`` cannot be ordered, so they are skipped.
    """
    nonempty_versions = history.filter("valid_from < valid_to")
    window = SlicedWindow.measure(nonempty_versions, keys, ["valid_from"])
    values = struct(*map(quoted, history.drop(*keys, "valid_from").columns))
    unambiguous_versions = (
        window.merge_ties(
            nonempty_versions,
            F.min(values).alias("_least"),
            F.max(values).alias("_greatest"),
        )
        .filter("_least = _greatest")
        .select("*", "_least.*")
    )
    with_previous = window.scan(
        unambiguous_versions,
        {"_previous": max_before(struct("valid_from", *tracked_columns))},
    )
    stack_args = ", ".join(
        f"{sql_string_literal(name)}, string(_previous.{quoted(name)}), string({quoted(name)})"
        for name in tracked_columns
    )
    return (
        with_previous.filter("_previous IS NOT NULL")
        .selectExpr(
            *keys,
            "valid_from",
            f"stack({len(tracked_columns)}, {stack_args}) AS (column_name, old_value, new_value)",
            *passthrough_columns,
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def merge_periods(history: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent versions that have the same values in ``group_columns``.

    ``intervals`` counts the distinct intervals that make up each period.
    """
    intervals = history.filter("valid_from < valid_to").select(
        *group_columns, *INTERVAL
    )
    window = SlicedWindow.measure(intervals, group_columns, INTERVAL)
    new_period_start = expr("if(valid_from <= covered_to, NULL, valid_from)")
    return (
        window.scan(
            window.distinct(intervals),
            {"covered_to": max_before(col("valid_to"))},
            {"earlier_start": max_before(new_period_start)},
        )
        .groupBy(
            *group_columns,
            coalesce(new_period_start, "earlier_start").alias("valid_from"),
        )
        .agg(F.max("valid_to").alias("valid_to"), count("*").alias("intervals"))
    )
