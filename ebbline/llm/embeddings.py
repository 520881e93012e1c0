"""Find near-duplicate vectors with random-hyperplane LSH, exact cosine similarity and connected components.

Two vectors at angle a lie on the same side of a random hyperplane with probability 1 - a / pi
(Charikar, 2002). Each hash table maps a vector to a signature of its signs against several planes.
Only the signatures are shuffled to find buckets with more than one vector; vectors are then sent only
to those buckets. Signatures can be larger than the vector itself, so they are recomputed on demand
and never stored.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ebbline.llm.batches import mark_group_starts
from ebbline.llm.frames import size_aware_join
from ebbline.llm.neighbours import (
    find_component_roots,
    map_tiles,
    split_buckets,
    union_edges,
    with_representatives,
)
from ebbline.sources.scratch import pin

# Extra signature bits beyond those needed to index the vectors, to keep random collisions rare.
_SPARE_BITS = 7
_VECTORS_PER_STEP = 512
# Merged buckets belong to a virtual hash table that precedes the first real one.
_MERGED_BUCKET_TABLE = -1
# Vectors and normals are quantized to integers at these scales, so dot products have no rounding error.
_VECTOR_QUANTIZATION_SCALE = 2.0**20
_NORMAL_QUANTIZATION_SCALE = 2.0**10


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH settings. Two vectors are linked if their cosine similarity is at least ``threshold``.

    ``miss_rate`` is the false negative rate for a pair exactly at the threshold; it is far lower for
    more similar pairs. ``chunk_rows`` (half the maximum number of rows that one task compares) affects
    only performance.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    seed: int = 0
    chunk_rows: int = 1024

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.chunk_rows > 0
        ):
            raise ValueError(f"out of range: {self}")

    def shape(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and planes per table that meet ``miss_rate`` for ``num_vectors``."""
        num_planes = num_vectors.bit_length() + _SPARE_BITS
        table_miss_rate = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(
                math.log(self.miss_rate)
                / math.log(max(table_miss_rate, self.miss_rate))
            ),
            num_planes,
        )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to float64, scaling each by a power of two so squaring cannot overflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class _Hyperplanes:
    """Random hyperplanes for all hash tables. Exact arithmetic keeps signs identical across tasks and machines."""

    def __init__(self, num_tables: int, num_planes: int, seed: int):
        self.tables = num_tables
        self._planes = num_planes
        self._seed = seed
        self._normals = np.empty((0, 0))

    def signatures(self, scaled_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return one row of signatures for each of the first ``num_tables`` hash tables."""
        num_vectors, dim = scaled_vectors.shape
        if self._normals.shape[1] != dim:
            rng = np.random.default_rng([self._seed, dim])
            self._normals = np.rint(
                rng.standard_normal((self.tables * self._planes, dim))
                * _NORMAL_QUANTIZATION_SCALE
            )
        signs = (
            self._normals[: num_tables * self._planes]
            @ np.rint(scaled_vectors.T * _VECTOR_QUANTIZATION_SCALE)
            > 0
        )
        return (1 << np.arange(self._planes)) @ signs.reshape(
            num_tables, self._planes, num_vectors
        )


def _compute_signatures(vector: Column, hyperplanes: _Hyperplanes) -> Column:
    @arrow_udf("array<long>")
    def signatures(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        num_tables = hyperplanes.tables
        signature_matrix = np.empty((len(vectors), num_tables), np.int64)
        for dim in np.unique(dims):
            same_dim_rows = np.flatnonzero(dims == dim)
            for rows in np.array_split(
                same_dim_rows, math.ceil(len(same_dim_rows) / _VECTORS_PER_STEP)
            ):
                signature_matrix[rows] = hyperplanes.signatures(
                    _rescale_vectors(vectors.take(rows)), num_tables
                ).T
        return pa.FixedSizeListArray.from_arrays(
            signature_matrix.ravel(), num_tables
        ).cast(pa.list_(pa.int64()))

    return signatures(vector)


def _find_candidate_buckets(points: DataFrame, hyperplanes: _Hyperplanes) -> DataFrame:
    """Return the entries of multi-node buckets, keeping identical buckets only in their earliest table.

    Nearly all buckets have a single node, so bucket sizes are counted first, using keys that compress
    well and no node data.
    """
    bucket_keys = ["table", "bucket"]
    signatures = posexplode(_compute_signatures(col("vector"), hyperplanes)).alias(
        "table", "signature"
    )
    entries = points.select("node", "cohort", signatures).selectExpr(
        "node", "table", "cohort ^ signature AS bucket"
    )
    bucket_sizes = pin(
        entries.groupBy(*bucket_keys)
        .agg(count("*").alias("bucket_rows"))
        .filter("bucket_rows > 1")
    )
    collisions = pin(size_aware_join(entries, bucket_sizes, bucket_keys, "inner"))
    distinct_buckets = (
        collisions.groupBy(*bucket_keys, "bucket_rows")
        .agg(F.min("node").alias("partner"), bit_xor(xxhash64("node")).alias("nodes"))
        .groupBy("bucket_rows", "partner", "nodes")
        .agg(F.min("table").alias("table"), min_by("bucket", "table").alias("bucket"))
    )
    candidates = size_aware_join(
        collisions,
        pin(distinct_buckets.select(*bucket_keys, "partner")),
        bucket_keys,
        "inner",
    )
    return candidates.withColumn("bucket", xxhash64(*bucket_keys))


def _merge_overlapping_buckets(entries: DataFrame, chunk_rows: int) -> DataFrame:
    """Merge large overlapping buckets when doing so reduces the number of comparisons.

    A large cluster of near-duplicates fills a bucket in every table and would be compared in each.
    Once merged, it is compared once and its pairs are skipped in other buckets. The ``crowd`` column
    holds the merged bucket's ID, or the node's own ID if it was not merged.
    """
    is_large = col("bucket_rows") > chunk_rows
    if (large_entries := entries.filter(is_large)).isEmpty():
        return entries.withColumn("crowd", col("node")).drop("partner")
    comparison_counts = large_entries.groupBy("node").agg(
        F.sum("bucket_rows").alias("comparisons")
    )
    members = pin(
        find_component_roots(large_entries)
        .withColumnRenamed("root", "crowd")
        .join(comparison_counts, "node")
    )
    component_stats = members.groupBy("crowd").agg(
        count("*").alias("bucket_rows"), avg("comparisons").alias("before")
    )
    merged_nodes = pin(
        size_aware_join(
            members, component_stats.filter("bucket_rows < before"), ["crowd"], "inner"
        )
    )
    other_entries = size_aware_join(
        entries.drop("partner"), merged_nodes.select("node", "crowd"), ["node"]
    )
    other_entries = other_entries.filter(~is_large | isnull("crowd")).withColumn(
        "crowd", coalesce("crowd", "node")
    )
    merged_entries = merged_nodes.withColumns(
        {"table": lit(_MERGED_BUCKET_TABLE), "bucket": xxhash64("crowd")}
    )
    return other_entries.unionByName(merged_entries.select(*other_entries.columns))


def _find_new_edges(
    tile: pa.RecordBatch, hyperplanes: _Hyperplanes, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's row pairs that meet ``threshold``, skipping those covered by a merged bucket or earlier table."""
    vectors = _rescale_vectors(tile["vector"])
    sides = tile["side"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    similarities = (
        vectors[left_rows]
        @ vectors[right_rows].T
        / np.outer(norms[left_rows], norms[right_rows])
    )
    left, right = np.nonzero(
        (similarities >= threshold) & (left_rows[:, None] < right_rows)
    )
    left, right = left_rows[left], right_rows[right]
    table_index = tile["table"][0].as_py()
    if table_index == _MERGED_BUCKET_TABLE or not len(left):
        return left, right
    for earlier_buckets in [
        tile["crowd"].to_numpy(),
        *hyperplanes.signatures(vectors, table_index),
    ]:
        if not len(left):
            break
        is_new = earlier_buckets[left] != earlier_buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _find_tile_edges(
    hyperplanes: _Hyperplanes, threshold: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each linked row's link count and, as ``partner``, its component's representative within the tile."""
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    representatives = nodes.copy()
    is_group_start = mark_group_starts(
        *(batch[name].to_numpy() for name in ("tile", "cohort", "table"))
    )
    for start, stop in pairwise([*np.flatnonzero(is_group_start).tolist(), len(batch)]):
        left, right = _find_new_edges(batch[start:stop], hyperplanes, threshold)
        if len(left):
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            representatives[start:stop] = nodes[
                start + union_edges(np.arange(stop - start), left, right)
            ]
    return pa.record_batch(
        {"node": nodes, "partner": representatives, "links": link_counts}
    ).filter(link_counts > 0)


def _with_comparison_keys(vectors: DataFrame, group_col: str | None) -> DataFrame:
    """Compute the blocking key ``cohort`` and a 128-bit ``content`` hash, which is null for invalid rows."""
    vector = col("embedding")
    group_key = lit(0) if group_col is None else col(group_col)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        group_key.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    hash_parts = [
        xxhash64(lit(part), group_key, vector).alias(part)
        for part in ("upper", "lower")
    ]
    return vectors.select(
        "vec_id",
        vector.alias("vector"),
        xxhash64(group_key, size(vector)).alias("cohort"),
        when(is_valid, struct(*hash_parts)).alias("content"),
    )


def find_near_duplicates(
    vectors: DataFrame,
    group_col: str | None = None,
    settings: HyperplaneLSH = HyperplaneLSH(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Rows are compared only if their vectors have the same dimension and, if ``group_col`` is given, they
    have the same non-null value in that column. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags rows with that ID.

    A vector that is null, empty or all zeros, or has a null or non-finite element, has no links.
    Identical vectors, including duplicate rows, are linked to each other and deduplicated before the
    search. ``component_id`` is null only if the component has no non-null ID. Other columns are
    ignored. Empty input produces empty output.
    """
    keyed_vectors = _with_comparison_keys(vectors, group_col)
    max_group_size = (
        vectors.groupBy(*filter(None, [group_col]))
        .agg(count("*").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    hyperplanes = _Hyperplanes(*settings.shape(max_group_size or 1), settings.seed)
    points = pin(
        keyed_vectors.filter("content IS NOT NULL")
        .groupBy("content", "cohort")
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    entries = _merge_overlapping_buckets(
        pin(_find_candidate_buckets(points, hyperplanes)), settings.chunk_rows
    )
    tiles = split_buckets(entries, settings.chunk_rows).join(
        points.drop("content", "first"), "node"
    )
    find_edges = partial(_find_tile_edges, hyperplanes, settings.threshold)
    edges = pin(
        map_tiles(
            tiles,
            find_edges,
            "node long, partner long, links long",
            ["cohort", "table", "side"],
        )
    )
    components = (
        with_representatives(points.select("node", "content", "first", "copies"), edges)
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr("content", "leader", "copies - 1 + coalesce(links, 0) AS n_links")
    )
    return size_aware_join(
        keyed_vectors.select("vec_id", "content"), pin(components), ["content"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )
