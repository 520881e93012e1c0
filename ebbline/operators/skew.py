"""Skew-aware joins and window aggregations.

Log tables are often skewed: one feed, load or policy can account for a third of the rows, and a
regular join or window would send all of them to one task. These operators detect skewed keys from a
bounded sample and handle them separately. Sampling affects only how the work is distributed, never
the result; without skewed keys the query plans are those of a regular join or window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ebbline.functions.clock import MICROSECOND_JSON_OPTIONS
from ebbline.functions.names import quoted

# Minimum rows per slice; splitting a group any further is not worth the overhead.
MIN_SLICE_ROWS_SETTING = "spark.ebbline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

_SLICES_PER_SHUFFLE_PARTITION = 4
_SAMPLES_PER_SLICE = 25
_SLICE = "_slice"

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


class SplitPoint(NamedTuple):
    """A range boundary within a skewed key: the key's hash and the sort position as JSON."""

    key_hash: int
    position: str


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice configured for the session."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def row_count(df: DataFrame) -> int:
    """Return the row count of ``df``, cached on first use so that sampling other keys does not recount it."""
    if (total := _row_count_cache.get(df)) is None:
        total = _row_count_cache[df] = df.count()
    return total


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(lit(0), *keys)


def _aligned_key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to their types in ``df``, as equal numbers of different types hash differently."""
    schema = df.schema.toNullable()
    return _key_hash([col(key).try_cast(schema[key].dataType) for key in keys])


def _skewed_key_hashes(split_points: Sequence[SplitPoint]) -> list[int]:
    return sorted({point.key_hash for point in split_points})


def _position(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(_key_hash(keys).alias("_key_hash"), *order_by)


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[SplitPoint]:
    """Return split points for the keys that exceed one slice, sorted by position.

    Regardless of table size, the sample has at most 200 rows and eight split points per shuffle partition.
    """
    spark = df.sparkSession
    total_rows = row_count(df)
    num_slices = min(
        total_rows // min_slice_rows(spark),
        _SLICES_PER_SHUFFLE_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if num_slices < 2:
        return []
    sample_size = min(total_rows, num_slices * _SAMPLES_PER_SLICE)
    sample_df = (
        df.select(*keys, *order_by)
        .sample(sample_size / total_rows, seed=0)
        .select(_position(keys, order_by).alias("position"))
        .orderBy("position")
        .limit(2 * sample_size)
    )
    row_index = (
        row_number().over(Window.partitionBy("position._key_hash").orderBy("position"))
        - 1
    )
    split_points_df = (
        sample_df.withColumn("piece", floor(row_index / (sample_size // num_slices)))
        .filter("piece > 0")
        .groupBy("position._key_hash", "piece")
        .agg(F.min("position").alias("start"))
        .orderBy("start")
        .select("_key_hash", to_json("start", MICROSECOND_JSON_OPTIONS))
    )
    return [SplitPoint(*row) for row in split_points_df.collect()]


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys that have too many rows for a single task."""
    return _skewed_key_hashes(_sample_split_points(df, keys, []))


def is_skewed_key(df: DataFrame, keys: Sequence[str], heavy: Sequence[int]) -> Column:
    """Return a predicate for the ``heavy`` key hashes of ``df``, usable on any DataFrame with those key columns."""
    return _aligned_key_hash(df, keys).isin(list(heavy))


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    """Join on same-named keys, keeping the columns of ``left_df`` first and in their original order."""
    key_aliases = {key: f"_twin_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        expr(f"{quoted(key)} {equality_op} {quoted(alias)}")
        for key, alias in key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    *,
    nulls_match: bool = False,
    like: DataFrame | None = None,
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    Rows with a skewed key, including null, avoid the shuffle: they are broadcast-joined to the
    lookup rows for those keys, of which there are at most eight per shuffle partition. Spark's own
    skew join optimization cannot be relied on here, as it does not apply when ``lookup_df`` is an
    aggregate on the join key.

    Keys are sampled eagerly. If ``df`` is expensive to compute, pass ``like``, a cheaper DataFrame
    with the same key distribution. To skip sampling, pass ``heavy``: the result of
    ``find_skewed_keys``, or ``()`` if no key is skewed.
    """
    if heavy is None:
        heavy = find_skewed_keys(df if like is None else like, keys)
    if not heavy:
        return equi_join(df, lookup_df, keys, how, nulls_match)
    is_skewed = is_skewed_key(df, keys, heavy)
    non_skewed_df = equi_join(df.filter(~is_skewed), lookup_df, keys, how, nulls_match)
    skewed_df = equi_join(
        df.filter(is_skewed),
        broadcast(lookup_df.filter(is_skewed)),
        keys,
        how,
        nulls_match,
    )
    return non_skewed_df.unionByName(skewed_df)


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed keys of ``skewed_df`` and replicate the matching rows of ``other_df`` for each salt."""
    split_counts = Counter(
        point.key_hash for point in _sample_split_points(like, keys, [])
    )
    if not split_counts:
        return skewed_df, other_df
    splits_by_key = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in split_counts.items())})"
    )
    max_salt = coalesce(
        try_element_at(splits_by_key, _aligned_key_hash(like, keys)), lit(0)
    )
    row_salt = pmod(F.hash(*map(quoted, skewed_df.columns)), max_salt + 1)
    all_salts = explode(sequence(lit(0), max_salt))
    return skewed_df.withColumn(salt_col, row_salt), other_df.withColumn(
        salt_col, all_salts
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames of distinct rows, either of which may have many rows per key.

    Neither side can be broadcast, so skewed keys are salted to spread their matches across tasks.
    ``like`` works as in ``lookup_join``, with one DataFrame for each side.
    """
    like_left, like_right = like or (left_df, right_df)
    left_df, right_df = _salt_join_sides(
        left_df, right_df, keys, like_left, "_left_salt"
    )
    right_df, left_df = _salt_join_sides(
        right_df, left_df, keys, like_right, "_right_salt"
    )
    salt_cols = [
        name for name in ("_left_salt", "_right_salt") if name in left_df.columns
    ]
    return left_df.join(right_df, [*keys, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding, following or all rows of a key that can be computed per slice.

    ``combine`` merges the partial result from the row's own slice with the aggregate over the slices
    selected by ``side``.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    side: Literal["before", "after", "all"]
    if_none: int | None = None

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window spec. "after" sorts descending because Spark's following frames are quadratic."""
        window = Window.partitionBy(*partition_by)
        if self.side == "all":
            return window
        direction = asc if self.side == "before" else desc
        return window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def _add_carry(own: Column, carry: Column) -> Column:
    return own + coalesce(carry, lit(0))


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum of ``value`` over the key's preceding rows, or null if there are none."""
    return WindowAggregate(value, F.max, greatest, "before")


def min_after(value: Column) -> WindowAggregate:
    """Return the minimum of ``value`` over the key's following rows, or null if there are none."""
    return WindowAggregate(value, F.min, least, "after")


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over the key's preceding rows, or 0 if there are none."""
    return WindowAggregate(value, F.sum, _add_carry, "before", if_none=0)


def sum_of_all(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over all the key's rows, or 0 if all values are null."""
    return WindowAggregate(
        value, F.sum, lambda own, total: coalesce(total, own), "all", if_none=0
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``, in ascending ``order``, that splits skewed keys into ranges (slices).

    Each slice is aggregated independently. The contribution of the key's other slices is computed
    from one summary row per slice and broadcast, so the data is shuffled once, as for a regular
    window. With no keys this is a global window that avoids moving all rows to a single partition.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SplitPoint]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Choose split points by sampling ``df``, which need only approximate the data to be scanned."""
        return cls(keys, order_by, _sample_split_points(df, keys, order_by))

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows that tie on key and order columns, and so cannot be split, exceed one slice."""
        return len(set(self.cuts)) < len(self.cuts)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows ahead of ``scan``, sharing its shuffle instead of adding another."""
        return self._gathered(df).distinct()

    def merge_ties(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Like ``distinct``, but aggregate the rows that tie on key and order columns."""
        df = self._gathered(df)
        return df.groupBy(*self._groups, *self.order).agg(*aggregates)

    def scan(self, df: DataFrame, *stages: Mapping[str, WindowAggregate]) -> DataFrame:
        """Add a column per named window aggregate. A stage may reference columns from earlier stages."""
        df = self._sliced(df)
        for aggregates in stages:
            partial_df = df.withColumns(
                {name: self._within(agg) for name, agg in aggregates.items()}
            )
            df = (
                self._carry_over(df, partial_df, aggregates)
                if self.cuts
                else partial_df
            )
        return df.drop(_SLICE)

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, _SLICE] if self.cuts else list(self.keys)

    def _is_heavy(self) -> Column:
        return _key_hash(self.keys).isin(_skewed_key_hashes(self.cuts))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice, unless large groups of ties need map-side aggregation first."""
        df = self._sliced(df)
        return (
            df.repartition(*self._groups)
            if self._groups and not self.has_heavy_ties
            else df
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice index: the number of split points at or before each skewed row, found by binary search."""
        if not self.cuts or _SLICE in df.columns:
            return df
        position = when(self._is_heavy(), _position(self.keys, self.order))
        df = df.withColumns({"_position": position, _SLICE: lit(0)})
        boundaries = from_json(
            lit("[" + ",".join(boundary for _, boundary in self.cuts) + "]"),
            ArrayType(df.schema["_position"].dataType),
            MICROSECOND_JSON_OPTIONS,
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = col(_SLICE) + (1 << bit)
            should_advance = try_element_at(boundaries, candidate) <= col("_position")
            df = df.withColumn(
                _SLICE, when(should_advance, candidate).otherwise(col(_SLICE))
            )
        return df.drop("_position")

    def _within(self, agg: WindowAggregate) -> Column:
        result = agg.aggregate(agg.value).over(agg.frame(self._groups, self.order))
        return result if agg.if_none is None else coalesce(result, lit(agg.if_none))

    def _carry_over(
        self,
        df: DataFrame,
        partial_df: DataFrame,
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        """Combine the per-slice results in ``partial_df`` with the aggregates of the key's other slices."""
        carry_cols = {name: f"_carry_{name}" for name in aggregates}
        slice_summary_df = (
            df.filter(self._is_heavy())
            .groupBy(*self._groups)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_df = slice_summary_df.withColumns(
            {
                carry_cols[name]: agg.aggregate(col(name)).over(
                    agg.frame(self.keys, [_SLICE])
                )
                for name, agg in aggregates.items()
            }
        ).drop(*aggregates)
        combined_cols = {
            name: agg.combine(col(name), col(carry_cols[name]))
            for name, agg in aggregates.items()
        }
        return (
            equi_join(
                partial_df, broadcast(carry_df), self._groups, "left", nulls_match=True
            )
            .withColumns(combined_cols)
            .drop(*carry_cols.values())
        )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row the number of times in ``count_col``, numbering the copies from 0 in ``index_col``.

    A row with more copies than fit in one slice is first split into chunks and repartitioned.
    """
    chunk_size = min_slice_rows(df.sparkSession)
    count = col(count_col)
    single_chunk_df = df.filter(count.between(1, chunk_size)).withColumn(
        "_first", lit(0).cast("bigint")
    )
    multi_chunk_df = (
        df.filter(count > chunk_size)
        .withColumn("_first", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_first"
        )
    )
    last_index = least(col("_first") + chunk_size, count) - 1
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(index_col, explode(sequence("_first", last_index)))
        .drop("_first", count_col)
    )
