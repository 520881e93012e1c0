"""Queries across a live table and its archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from ebbline.functions.clock import hours_between
from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.skew import SlicedWindow, lookup_join, max_before, sum_before
from ebbline.operators.tiering import Tiers


def _get_tier_presence(tiers: Tiers, columns: Sequence[str]) -> DataFrame:
    """Return ``is_live``, ``is_archived`` and the latest archive timestamp per distinct value of ``columns``."""
    return (
        tiers.stacked()
        .groupBy(*columns)
        .agg(
            expr("any(tier = 'live') AS is_live"),
            expr("any(tier = 'archive') AS is_archived"),
            F.max(ARCHIVED_AT_COLUMN).alias(ARCHIVED_AT_COLUMN),
        )
    )


def get_latest_entries(
    tiers: Tiers, group_col: str, order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` distinct entries per group by ``order_by``, ranked in ``recency``.

    Entries with a null in the group or order columns are dropped. Spark applies the limit in each
    task before shuffling by group, so a large group costs no more than a small one.
    """
    newest_first = Window.partitionBy(group_col).orderBy(*map(desc, order_by))
    return (
        _get_tier_presence(tiers, [group_col, *order_by])
        .dropna(subset=[group_col, *order_by])
        .withColumn("recency", row_number().over(newest_first))
        .filter(col("recency") <= count)
    )


def add_tier_location(df: DataFrame, tiers: Tiers, key: str) -> DataFrame:
    """Add ``found_in`` and ``found_archived_at``, the current location of the row referenced by ``key``.

    ``found_in`` is ``live``, ``archive``, ``both`` or ``gone``. Keys need not be unique in the
    tiers; they are aggregated to one row each before the join.
    """
    location = expr(
        "CASE WHEN NOT is_archived THEN 'live' WHEN is_live THEN 'both' ELSE 'archive' END"
    )
    locations_df = _get_tier_presence(tiers, [key]).select(
        key,
        location.alias("found_in"),
        col(ARCHIVED_AT_COLUMN).alias("found_archived_at"),
    )
    return lookup_join(df, locations_df, [key]).fillna({"found_in": "gone"})


def summarize_archive_runs(
    archive_df: DataFrame, measures: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per archive timestamp, i.e. per past run that moved rows.

    Each row has ``moved_rows``, the given aggregates, ``hours_since_previous`` and the cumulative
    ``total_rows``. The number of timestamps is unbounded, so running values use a ``SlicedWindow``.
    """
    timestamped_df = archive_df.filter(col(ARCHIVED_AT_COLUMN).isNotNull())
    runs_df = timestamped_df.groupBy(ARCHIVED_AT_COLUMN).agg(
        F.count("*").alias("moved_rows"), *measures
    )
    aggregates = {
        "_previous": max_before(col(ARCHIVED_AT_COLUMN)),
        "_earlier": sum_before(col("moved_rows")),
    }
    return (
        SlicedWindow.measure(runs_df, [], [ARCHIVED_AT_COLUMN])
        .scan(runs_df, aggregates)
        .select(
            *runs_df.columns,
            hours_between(col("_previous"), col(ARCHIVED_AT_COLUMN)).alias(
                "hours_since_previous"
            ),
            expr("_earlier + moved_rows AS total_rows"),
        )
    )
