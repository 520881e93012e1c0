"""Detect benchmark text in training documents with suffix arrays, and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is not broadcast either: tasks stream it from the shared directory in blocks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are
compared by value, not by hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, length, min_by, struct
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructType

from ebbline.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    flatten_bytes,
    concat_ranges,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from ebbline.llm.shared_files import open_file
from ebbline.llm.suffix_array import (
    END_OF_TEXT,
    SuffixMatches,
    search,
    build_suffix_array,
)
from ebbline.sources.files import HadoopFileSystem
from ebbline.sources.scratch import scratch_path

SHARD_BYTES = 4 << 20

_ITEMS_PER_READ = 4096
_UNKNOWN_WORD_ID = -1
# Maps each byte to its lowercase form, or to 0 if it is a word separator.
_WORD_BYTE_TABLE = np.array(
    [ord(bytes([b]).lower()) * (b > 0x7F or bytes([b]).isalnum()) for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is ``window`` consecutive words of a benchmark item, or the entire item if it is shorter.
    A document word is a hit if it falls within an occurrence of a window. A document is contaminated
    if it has at least one hit and the fraction of its words that are hits is at least ``1 / one_in``.
    """

    window: int = 13
    one_in: int = 20


class _TokenizedTexts(NamedTuple):
    """Texts encoded as token IDs (``vocabulary`` index plus 1).

    Text ``i`` starts at offset ``bounds[i]`` and ends with an end-of-text marker.
    """

    numbers: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def longest(self, lengths: np.ndarray) -> np.ndarray:
        """Return the first position with the maximum length in each text."""
        is_max = lengths == np.repeat(
            np.maximum.reduceat(lengths, self.bounds[:-1]), self.counts + 1
        )
        max_positions = np.flatnonzero(is_max)
        return max_positions[np.searchsorted(max_positions, self.bounds[:-1])]


def _tokenize_words(texts: pa.Array) -> _TokenizedTexts:
    data, text_offsets = flatten_bytes(texts)
    normalized = _WORD_BYTE_TABLE[data]
    in_word = normalized != 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    encoded = split_bytes(
        normalized[in_word], sizes_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    token_ids = np.insert(encoded.indices.to_numpy() + 1, word_offsets[1:], END_OF_TEXT)
    return _TokenizedTexts(
        token_ids, encoded.dictionary, word_offsets + np.arange(len(word_offsets))
    )


@dataclass
class _Benchmark:
    """Benchmark items stored as Parquet and read in blocks of item IDs and tokenized texts."""

    files: list[str]

    def _read(self) -> Iterator[tuple[pa.Array, _TokenizedTexts]]:
        for path in self.files:
            with open_file(path) as file:
                for batch in ParquetFile(file).iter_batches(
                    _ITEMS_PER_READ, use_threads=False
                ):
                    for span in slice_texts_by_bytes(batch["text"], SHARD_BYTES):
                        yield batch["item_id"][span], _tokenize_words(
                            batch["text"][span]
                        )

    @cached_property
    def _first_two(self) -> list[tuple[pa.Array, _TokenizedTexts]]:
        return list(islice(self._read(), 2))

    def blocks(self) -> Iterable[tuple[pa.Array, _TokenizedTexts]]:
        return self._first_two if len(self._first_two) < 2 else self._read()


def _stored(items: DataFrame) -> _Benchmark:
    """Write the items to the shared folder, in files of about one block."""
    fs = HadoopFileSystem(items.sparkSession)
    output_dir = fs.qualified(scratch_path(items.sparkSession, "benchmark"))
    items = items.select("item_id", to_utf8_bytes("text").alias("text"))
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    items.repartition(total_bytes // SHARD_BYTES + 1).write.parquet(output_dir)
    return _Benchmark([f"{output_dir}/{name}" for name in fs.names(output_dir)])


class _Shard:
    """A batch of complete documents and their word-level suffix array."""

    def __init__(self, texts: pa.Array):
        self.words = _tokenize_words(texts)
        self.order = build_suffix_array(self.words.numbers)

    def search(
        self, items: _TokenizedTexts, full_depth: int
    ) -> Iterator[SuffixMatches]:
        vocab_indices = (
            pc.index_in(self.words.vocabulary, value_set=items.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        token_id_map = np.full(len(items.vocabulary) + 1, _UNKNOWN_WORD_ID)
        token_id_map[vocab_indices[vocab_indices >= 0] + 1] = (
            np.flatnonzero(vocab_indices >= 0) + 1
        )
        return search(
            self.words.numbers, self.order, token_id_map[items.numbers], full_depth
        )


def _compute_shard_overlaps(
    shard: _Shard,
    benchmark: _Benchmark,
    rule: ContaminationRule,
    result_type: pa.StructType,
) -> pa.Array:
    words = shard.words
    match_lengths = np.zeros(len(words.numbers), np.int64)
    pairs = [
        pa.schema(
            {"row": pa.int64(), "item_id": result_type["item_ids"].type.value_type}
        ).empty_table()
    ]
    for item_ids, items in benchmark.blocks():
        min_lengths = np.full(len(items.numbers), rule.window)
        min_lengths[items.bounds[:-1]] = np.minimum(items.counts, rule.window)
        for depth, starts, low, high in shard.search(items, rule.window):
            is_long_enough = min_lengths[starts] <= depth
            # Suffixes with a common prefix share a suffix array range, so scan each range only once.
            range_starts, unique_indices = np.unique(
                low[is_long_enough], return_index=True
            )
            range_sizes = high[is_long_enough][unique_indices] - range_starts
            positions = shard.order[concat_ranges(range_starts, range_sizes)]
            match_lengths[positions] = np.maximum(match_lengths[positions], depth)
            if (is_window := min_lengths[starts] == depth).any():
                doc_ranges = pa.table(
                    {
                        "range": np.repeat(range_starts, range_sizes),
                        "row": words.text_of(positions),
                    }
                )
                item_ranges = pa.table(
                    {
                        "range": low[is_window],
                        "item_id": item_ids.take(items.text_of(starts[is_window])),
                    }
                )
                joined = _deduplicate_table(doc_ranges).join(
                    _deduplicate_table(item_ranges),
                    "range",
                    join_type="inner",
                    use_threads=False,
                )
                pairs.append(_deduplicate_table(joined.select(["row", "item_id"])))

    matches = _deduplicate_table(pa.concat_tables(pairs)).sort_by(
        [("row", "ascending"), ("item_id", "ascending")]
    )
    item_offsets = np.searchsorted(
        matches["row"].to_numpy(), np.arange(len(words.bounds))
    ).astype(np.int32)
    positions = np.arange(len(match_lengths))
    n_hit = np.add.reduceat(
        np.maximum.accumulate(positions + match_lengths) > positions,
        words.bounds[:-1],
        dtype=np.int64,
    )
    longest_starts = words.longest(match_lengths)
    columns = [
        words.counts,
        n_hit,
        pa.ListArray.from_arrays(item_offsets, matches["item_id"].combine_chunks()),
        match_lengths[longest_starts],
        pa.array(longest_starts - words.bounds[:-1], mask=n_hit == 0),
        (n_hit > 0) & (n_hit * rule.one_in >= words.counts),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(result_type))


def _deduplicate_table(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def compute_overlap(
    text: Column | str, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> Column:
    """Return a struct column describing a text's overlap with a benchmark of ``item_id`` and ``text``.

    The fields are ``n_words``, ``n_hit``, ``item_ids`` (sorted IDs of items with a matching window),
    ``longest_match`` (length in words of the longest match containing such a window),
    ``longest_start`` (that match's zero-based word offset) and ``contaminated``. If there are no hits,
    ``item_ids`` is empty, ``longest_match`` is 0 and ``longest_start`` is null.

    Null and empty texts have no words, in both documents and items. Duplicate items count once, and a
    null ID sorts last. An empty benchmark produces no hits. A text larger than the shard size gets its
    own shard.
    """
    benchmark = _stored(items)
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "n_hit": pa.int64(),
            "item_ids": pa.list_(to_arrow_type(items.schema["item_id"].dataType)),
            "longest_match": pa.int64(),
            "longest_start": pa.int64(),
            "contaminated": pa.bool_(),
        }
    )

    @arrow_udf(from_arrow_type(result_type))
    def overlaps(texts: pa.Array) -> pa.Array:
        shards = (
            _Shard(texts[span]) for span in slice_texts_by_bytes(texts, SHARD_BYTES)
        )
        return pa.concat_arrays(
            [
                _compute_shard_overlaps(shard, benchmark, rule, result_type)
                for shard in shards
            ]
        )

    return overlaps(to_utf8_bytes(text))


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows whose ``text`` is contaminated, preserving all columns. Rows are evaluated independently."""
    return docs.filter(~compute_overlap("text", items, rule)["contaminated"])


def _find_longest_matches_per_shard(
    benchmark: _Benchmark, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[span]
        for batch in batches
        for span in slice_texts_by_bytes(batch["text"], SHARD_BYTES)
    ):
        docs = docs.sort_by("doc_id")
        shard = _Shard(docs["text"])
        for item_ids, items in benchmark.blocks():
            match_lengths, range_starts, range_ends = np.zeros(
                (3, len(items.numbers)), np.int64
            )
            for depth, starts, low, high in shard.search(items, 1):
                match_lengths[starts], range_starts[starts], range_ends[starts] = (
                    depth,
                    low,
                    high,
                )
            longest_starts = items.longest(match_lengths)
            matched_items = np.flatnonzero(match_lengths[longest_starts])
            longest_starts = longest_starts[matched_items]
            positions = np.array(
                [
                    shard.order[range_starts[start] : range_ends[start]].min()
                    for start in longest_starts
                ],
                np.int64,
            )
            doc_indices = shard.words.text_of(positions)
            yield pa.record_batch(
                {
                    "item_id": item_ids.take(matched_items),
                    "length": match_lengths[longest_starts],
                    "item_start": longest_starts - items.bounds[matched_items],
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "doc_start": positions - shard.words.bounds[doc_indices],
                }
            )


def find_longest_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the longest verbatim match and its location for each item that shares a word with the corpus.

    The columns are ``item_id``, ``length``, ``item_start``, ``doc_id`` and ``doc_start``. Lengths and
    zero-based offsets are in words. Ties are broken by lowest ``item_start``, then lowest ``doc_id``.
    """
    schema = (
        StructType([items.schema["item_id"]])
        .add("length", "long")
        .add("item_start", "long")
    )
    schema = schema.add(docs.schema["doc_id"]).add("doc_start", "long")
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    shard_matches = texts.mapInArrow(
        partial(_find_longest_matches_per_shard, _stored(items)), schema
    )
    sort_key = struct(
        -col("length"), "item_start", isnull("doc_id"), "doc_id", "doc_start"
    )
    best_match = min_by(struct("length", "item_start", "doc_id", "doc_start"), sort_key)
    return (
        shard_matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )
