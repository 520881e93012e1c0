"""Shared helpers for both near-duplicate operators: bucket tiling and connected components."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from ebbline.llm.batches import mark_group_starts
from ebbline.llm.frames import size_aware_join
from ebbline.operators.dependencies import connected_components
from ebbline.sources.scratch import pin

_EDGES_PER_CONTRACTION = 1 << 20


def split_buckets(entries: DataFrame, chunk_rows: int) -> DataFrame:
    """Split buckets into bounded tiles, replacing ``bucket`` and ``bucket_rows`` with ``tile`` and ``side``.

    ``bucket_rows`` is the bucket size, or null for a small bucket. Each bucket is hash-partitioned by
    ``node`` into chunks of about ``chunk_rows`` rows. Each chunk forms a tile with side 0, and each pair
    of chunks forms a tile with sides -1 and 1. Any two nodes in a bucket therefore share exactly one
    tile where their sides sum to 0, and no task holds more than two chunks of a skewed bucket.
    """
    n_chunks = ceil(coalesce("bucket_rows", lit(1)) / chunk_rows)
    chunked = entries.withColumns(
        {
            "own": pmod(xxhash64("node"), n_chunks),
            "other": explode(sequence(lit(0), n_chunks - 1)),
        }
    )
    return chunked.withColumns(
        {
            "tile": xxhash64("bucket", least("own", "other"), greatest("own", "other")),
            "side": signum(col("own") - col("other")).cast("tinyint"),
        }
    ).drop("bucket", "bucket_rows", "own", "other")


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, amortising the call overhead across small tiles.

    Rows are sorted deterministically so that a task retried after an executor loss produces identical
    edges. This is required because part of the first attempt's output may already have been read.
    """

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = np.flatnonzero(
                mark_group_starts(batch["tile"].to_numpy())
            )[-1]
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield compare(batch[:last_tile_start])
        yield from map(compare, pending)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", *sort_cols, "node")
        .mapInArrow(compare_partition, schema)
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each index points to the smallest index in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(edge_batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Return edges with the same connectivity, each linking a node to the smallest node in its component."""
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("high", "low")
            for batch in edge_batches
        ]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_edges(np.arange(len(nodes)), *indices.reshape(2, -1))]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _EDGES_PER_CONTRACTION:
            yield _to_star_edges(buffered)
            buffered = []
    if buffered:
        yield _to_star_edges(buffered)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked to a different ``partner`` to ``root``, the smallest node in its component.

    Each task first contracts its local edges, which saves most iterations of the distributed connected
    components algorithm. Edges are sorted to keep retries deterministic, as in ``map_tiles``.
    """
    canonical_edges = edges.selectExpr(
        "greatest(node, partner) AS high", "least(node, partner) AS low"
    )
    partitioned = (
        canonical_edges.filter("high > low")
        .hint("rebalance", "high")
        .sortWithinPartitions("high", "low")
    )
    roots = connected_components(
        partitioned.mapInArrow(
            _contract_partition_edges, "high long, low long"
        ).distinct()
    )
    return roots.selectExpr("high AS node", "low AS root").union(
        roots.select("low", "low").distinct()
    )


def with_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` with an edge or multiple ``copies``, adding the component's minimum ``first`` as ``leader``."""
    members = pin(
        nodes.join(find_component_roots(edges), "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .withColumn("root", coalesce("root", "node"))
    )
    representatives = pin(members.groupBy("root").agg(F.min("first").alias("leader")))
    return size_aware_join(members, representatives, ["root"]).drop("root")
