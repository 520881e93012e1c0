"""Assign consecutive row numbers to tables of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ebbline.operators.skew import SlicedWindow, sum_before
from ebbline.sources.scratch import pin


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    first: int = 1,
    *,
    order_is_key: bool = False
) -> DataFrame:
    """Add row numbers as ``output_column``, starting at ``first``, by ``order_by`` ascending, nulls first.

    Rows are numbered within range partitions and offset by the sizes of the preceding partitions,
    so no task processes the whole table. Ties are broken by a row hash, and exact duplicates by an
    id made stable by checkpointing, so a partition boundary can fall anywhere. Set ``order_is_key``
    when ties are rare to skip the tie-breakers and the checkpoint write.
    """
    tie_breakers = {}
    if not order_is_key:
        serialized_row = struct("*").cast("string")
        tie_breakers = {
            "_row_hash": xxhash64(serialized_row),
            "_copy_id": monotonically_increasing_id(),
        }
        df = pin(df.withColumns(tie_breakers))
    window = SlicedWindow.measure(df, [], [*order_by, *tie_breakers])
    ranked_df = window.scan(df, {output_column: sum_before(lit(1))})
    return ranked_df.withColumn(output_column, col(output_column) + first).drop(
        *tie_breakers
    )


def get_next_key(column: str, *tables: DataFrame) -> int:
    """Return the maximum key across all tables plus one, or 1 if they are empty.

    Include the archive or history table so that the keys of removed rows are not reused.
    """
    keys = reduce(DataFrame.union, (table.select(column) for table in tables))
    return (keys.agg(F.max(column)).collect()[0][0] or 0) + 1
