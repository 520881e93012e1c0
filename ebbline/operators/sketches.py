"""Approximate aggregations using sketches whose size is independent of the row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from ebbline.functions.names import quoted

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's non-null count of ``column`` as ``values``, plus one column per quantile."""
    estimates = percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    quantile_columns = [
        col("_quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*group_columns)
        .agg(count("*").alias("values"), estimates.alias("_quantiles"))
        .select(*group_columns, "values", *quantile_columns)
    )


def build_distinct_sketches(
    df: DataFrame, group_columns: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``row_count`` and a HyperLogLog sketch per column in ``columns_by_alias``.

    Unlike distinct counts, sketches can still be merged after the source rows have been purged.
    """
    sketches = [
        hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return df.groupBy(*group_columns).agg(count("*").alias("row_count"), *sketches)


def merge_distinct_sketches(
    summaries: DataFrame, group_columns: Sequence[str], sketch_columns: Sequence[str]
) -> DataFrame:
    """Roll up row counts and distinct count estimates by ``group_columns``, or globally if empty."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
    return summaries.groupBy(*group_columns).agg(
        expr("coalesce(sum(row_count), 0) AS row_count"), *estimates
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return values that make up at least ``share`` of the non-null rows, with ``estimated_rows``.

    A single pass builds a frequent-items sketch whose count error is below a tenth of that share.
    No heavy hitter is missed, and no value with less than half the share is reported.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    return (
        df.filter(col(column).isNotNull())
        .agg(
            count("*").alias("total"),
            expr(
                f"approx_top_k({quoted(column)}, {top_k}, {max_items_tracked}) AS top"
            ),
        )
        .select("total", inline("top"))
        .filter(col("count") >= 0.75 * share * col("total"))
        .select(col("item").alias(column), col("count").alias("estimated_rows"))
    )
