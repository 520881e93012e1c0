"""Near-duplicate text detection using SimHash and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to a set of reference fingerprints. By the
triangle inequality, the difference between two rows in any coordinate is a lower bound on the distance
between their fingerprints. Pairs are pruned on that bound and only the remaining candidates are compared.

Scanning a single table for the whole corpus would take quadratic time, so each bucket has its own. The
64 bits are split into blocks. Fingerprints within distance d differ in at most d blocks, so they share a
bucket for some choice of ignored blocks. Neither bucketing nor pruning introduces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ebbline.llm.batches import apply_text_udf
from ebbline.llm.frames import size_aware_join
from ebbline.llm.neighbours import (
    map_tiles,
    split_buckets,
    union_edges,
    with_representatives,
)
from ebbline.sources.scratch import pin

FINGERPRINT_BITS = 64

_SHINGLES_PER_BATCH = 0xFFFF
_TARGET_BUCKET_ROWS = 64


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints are built from shingles of ``shingle_words`` words and match when their Hamming distance
    is at most ``max_distance``. ``pivots`` and ``chunk_rows`` (half the maximum number of rows that a task
    compares at once) affect only performance.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    pivots: int = 32
    chunk_rows: int = 2048

    def __post_init__(self):
        if (
            not 0 <= self.max_distance < FINGERPRINT_BITS
            or min(self.shingle_words, self.pivots, self.chunk_rows) < 1
        ):
            raise ValueError(f"out of range: {self}")


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column | str, config: SimHash = SimHash()) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle is counted.
    Text shorter than a shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text, config.shingle_words, config.seed)
            for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return apply_text_udf(text, compute_fingerprints, "long")


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` are equal under at least one.

    Larger inputs get more and wider masks, which keeps the typical bucket small.
    """
    n_blocks = max_distance + 1
    while n_blocks < FINGERPRINT_BITS and n_fingerprints > _TARGET_BUCKET_ROWS * 2 ** (
        FINGERPRINT_BITS * (1 - max_distance / n_blocks)
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def filter_pairs_by_pivots(
    pivot_distances: np.ndarray, tiles: np.ndarray, sides: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs within each tile whose pivot distances differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot. Each row is compared with the following rows until
    that distance alone rules out the rest.
    """
    order = np.lexsort((pivot_distances[:, 0], tiles))
    pivot_distances = pivot_distances[order]
    tiles = tiles[order]
    sides = sides[order]
    rows = np.arange(len(order))
    for offset in range(1, len(order)):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (tiles[rows + offset] == tiles[rows])
            & (
                pivot_distances[rows + offset, 0] - pivot_distances[rows, 0]
                <= max_distance
            )
        ]
        if not len(rows):
            return
        left = rows[sides[rows] + sides[rows + offset] == 0]
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[left], order[left + offset]


def _find_tile_edges(config: SimHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of each tile's matches, so even a dense tile yields fewer edges than rows."""
    nodes = batch["node"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    pivots = np.random.default_rng(config.seed).integers(
        1 << FINGERPRINT_BITS, size=config.pivots, dtype=np.uint64
    )
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    roots = np.arange(len(nodes))
    for left, right in filter_pairs_by_pivots(
        pivot_distances, tiles, sides, config.max_distance
    ):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= config.max_distance
        )
        roots = union_edges(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "partner": nodes[roots[has_parent]]}
    )


def _find_edges(nodes: DataFrame, config: SimHash) -> DataFrame:
    masks = array(
        *[
            lit(mask).cast("long")
            for mask in build_bucket_masks(nodes.count(), config.max_distance)
        ]
    )
    entries = nodes.select("node", explode(masks).alias("mask")).selectExpr(
        "node", "xxhash64(mask, node & mask) AS bucket"
    )
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_rows"))
    skewed_buckets = pin(bucket_sizes.filter(col("bucket_rows") > config.chunk_rows))
    tiles = split_buckets(
        size_aware_join(entries, skewed_buckets, ["bucket"]), config.chunk_rows
    )
    return map_tiles(
        tiles, partial(_find_tile_edges, config), "node long, partner long"
    )


def cluster_fingerprints(members: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Cluster materialised (``member``, ``fingerprint``) rows, adding each cluster's smallest member as ``leader``.

    Identical fingerprints are deduplicated first, so exact duplicates add only one row to the search.
    """
    nodes = pin(
        members.groupBy(col("fingerprint").alias("node")).agg(
            F.min("member").alias("first"), count("*").alias("copies")
        )
    )
    representatives = pin(
        with_representatives(nodes, _find_edges(nodes, config)).selectExpr(
            "node AS fingerprint", "leader"
        )
    )
    return size_aware_join(members, representatives, ["fingerprint"]).withColumn(
        "leader", coalesce("leader", "member")
    )


def _document_key() -> Column:
    """Return a composite key that identifies a document and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _cluster_documents(docs: DataFrame, config: SimHash) -> DataFrame:
    members = docs.select(
        _document_key().alias("member"),
        fingerprint("text", config).alias("fingerprint"),
    )
    return cluster_fingerprints(pin(members), config)


def find_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the cluster) for each row.

    Null and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows each
    produce an output row. ``component_id`` is null only if every id in the cluster is null. Other columns
    are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, config).selectExpr(
        "member.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the smallest text hash and then by the row's
    string representation, so exact duplicate rows are kept once.
    """
    members = (
        _cluster_documents(docs, config)
        .groupBy("member")
        .agg(expr("every(member = leader) AS leads"), count("*").alias("copies"))
    )
    duplicate_keys = pin(members.filter("NOT leads OR copies > 1"))
    rows = docs.select(_document_key().alias("member"), struct("*").alias("row"))
    unique_rows = size_aware_join(
        rows, duplicate_keys.select("member"), ["member"], "anti"
    )
    tied_rows = size_aware_join(
        rows, duplicate_keys.filter("leads").select("member"), ["member"], "semi"
    )
    deduplicated_rows = tied_rows.groupBy("member").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduplicated_rows).select("row.*")
