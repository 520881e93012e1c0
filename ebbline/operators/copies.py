"""Detect and reconcile full-row duplicates in tables without a primary key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, xxhash64
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ebbline.functions.names import quoted
from ebbline.model import ARCHIVED_AT_COLUMN
from ebbline.operators.skew import lookup_join, repeat_rows
from ebbline.operators.tiering import Tiers
from ebbline.sources.scratch import pin

_FINGERPRINT_COLUMN = "_fingerprint"


def fingerprint(schema: StructType) -> Column:
    """Hash a row's numeric and temporal columns, which are cheap to read, or all columns if it has none."""
    fixed_width_types = (NumericType, DateType, TimestampType, TimestampNTZType)
    fields = [
        field for field in schema if isinstance(field.dataType, fixed_width_types)
    ] or schema.fields
    return xxhash64(
        *[col(quoted(field.name)).try_cast(field.dataType) for field in fields]
    )


def find_shared_fingerprints(tiers: Tiers) -> DataFrame:
    """Return the fingerprints that occur in both the live and archive tiers.

    This shuffles only eight bytes per row to find the few candidates that need a full comparison. A hash
    collision only adds a candidate and never affects correctness.
    """
    return (
        tiers.stacked()
        .groupBy(fingerprint(tiers.live.schema).alias(_FINGERPRINT_COLUMN))
        .agg(expr("any(tier = 'live') AND any(tier = 'archive') AS in_both"))
        .filter("in_both")
        .select(_FINGERPRINT_COLUMN)
    )


def filter_by_fingerprint(
    df: DataFrame,
    live_schema: StructType,
    fingerprints_df: DataFrame,
    wanted: bool = True,
) -> DataFrame:
    """Return the rows whose fingerprint is in ``fingerprints_df``, or all other rows if ``wanted`` is false."""
    hashed_df = df.withColumn(_FINGERPRINT_COLUMN, fingerprint(live_schema))
    return lookup_join(
        hashed_df, fingerprints_df, [_FINGERPRINT_COLUMN], "semi" if wanted else "anti"
    ).drop(_FINGERPRINT_COLUMN)


def count_copies_by_tier(tiers: Tiers, fingerprints_df: DataFrame) -> DataFrame:
    """Return each distinct candidate row with its ``live_copies`` and ``archive_copies`` counts."""
    return (
        filter_by_fingerprint(tiers.stacked(), tiers.live.schema, fingerprints_df)
        .groupBy(*map(quoted, tiers.live.columns))
        .agg(
            expr("count_if(tier = 'live') AS live_copies"),
            expr("count_if(tier = 'archive') AS archive_copies"),
        )
    )


def get_unarchived_copies(counts_df: DataFrame) -> DataFrame:
    """Return live rows minus archived rows (as in ``EXCEPT ALL``), given the output of ``count_copies_by_tier``."""
    surplus_df = counts_df.withColumn("_surplus", expr("live_copies - archive_copies"))
    return repeat_rows(surplus_df, "_surplus", "_copy").drop(
        "_copy", "live_copies", "archive_copies"
    )


def find_rearchived_rows(archive_df: DataFrame) -> DataFrame:
    """Return each distinct row archived at multiple timestamps. Such rows appear as duplicates in the unified view.

    Each row includes its distinct timestamp count (``stamps``), its count of timestamped ``copies``,
    and its first and last archive timestamps.
    """
    timestamped_df = archive_df.filter(col(ARCHIVED_AT_COLUMN).isNotNull())
    data_schema = archive_df.drop(ARCHIVED_AT_COLUMN).schema
    candidates_df = (
        timestamped_df.groupBy(fingerprint(data_schema).alias(_FINGERPRINT_COLUMN))
        .agg((F.min(ARCHIVED_AT_COLUMN) < F.max(ARCHIVED_AT_COLUMN)).alias("varies"))
        .filter("varies")
        .select(_FINGERPRINT_COLUMN)
    )
    return (
        filter_by_fingerprint(timestamped_df, data_schema, pin(candidates_df))
        .groupBy(*map(quoted, data_schema.names))
        .agg(
            count_distinct(ARCHIVED_AT_COLUMN).alias("stamps"),
            count("*").alias("copies"),
            F.min(ARCHIVED_AT_COLUMN).alias("first_archived_at"),
            F.max(ARCHIVED_AT_COLUMN).alias("last_archived_at"),
        )
        .filter("stamps > 1")
    )
