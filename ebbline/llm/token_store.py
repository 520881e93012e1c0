"""Store a corpus as a single sequence of token ids, with random access to individual tokens.

A store is a folder of token files (see ``token_file``) and a Parquet table, ``manifest``, that records each
file's start offset in the sequence. The manifest is written last, so a store without one is incomplete.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ebbline.llm.batches import (
    sizes_to_offsets,
    slice_by_size,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from ebbline.llm.frames import size_aware_join
from ebbline.llm.shared_files import create_file, resolve_empty_folder, open_file
from ebbline.llm.token_file import DOCUMENT_DTYPE, TokenFile, write_tokens
from ebbline.llm.tokenizing import Encoder, Vocabulary
from ebbline.operators.skew import SlicedWindow, sum_before
from ebbline.sources.files import HadoopFileSystem
from ebbline.sources.scratch import pin

_TEXT_BYTES_PER_STEP = 3 << 19
_TOKENS_PER_STEP = 1 << 20
_TASKS_PER_FILE = 16


@dataclass(frozen=True)
class EncodingConfig:
    """Encoding settings: a ``tokenizers`` JSON file, the end-of-document id, and the target tokens per file.

    If ``literal_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    tokenizer_file: str
    end_id: int
    literal_specials: bool = False
    file_tokens: int = 1 << 23


def _encode_batches(
    encoder: Encoder, encoding: EncodingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``doc_id`` and ``ids``. Only a single-document batch can exceed the target file size."""
    for docs in (
        batch[span]
        for batch in batches
        for span in slice_texts_by_bytes(batch["text"], _TEXT_BYTES_PER_STEP)
    ):
        ids, offsets = encoder.encode(docs["text"])
        ids, offsets = np.insert(
            ids, offsets[1:], encoding.end_id
        ), offsets + np.arange(len(offsets))
        encoded = pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "ids": pa.LargeListArray.from_arrays(offsets, ids),
            }
        )
        yield from (
            encoded[span]
            for span in slice_by_size(np.diff(offsets), encoding.file_tokens)
        )


def _write_file(
    folder: str, file_index: int, batches: list[pa.RecordBatch]
) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([batch["doc_id"] for batch in batches])
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["unnamed"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["end"] = np.cumsum(
        np.concatenate([batch["ids"].value_lengths() for batch in batches])
    )
    file_name = f"tokens-{TaskContext.get().partitionId():010d}-{file_index:07d}.dac"
    with create_file(f"{folder}/{file_name}") as stream:
        write_tokens(
            stream, documents, [batch["ids"].flatten().to_numpy() for batch in batches]
        )
    return pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [len(documents)],
            "n_tokens": documents["end"][-1:].copy(),
        }
    )


def _write_partition(
    folder: str,
    vocabulary: Vocabulary,
    encoding: EncodingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_tokens, file_index = [], 0, 0
    for batch in _encode_batches(
        Encoder(vocabulary, encoding.literal_specials), encoding, batches
    ):
        buffer.append(batch)
        buffered_tokens += len(batch["ids"].flatten())
        if buffered_tokens >= encoding.file_tokens:
            yield _write_file(folder, file_index, buffer)
            buffer = []
            buffered_tokens = 0
            file_index = file_index + 1
    if buffer:
        yield _write_file(folder, file_index, buffer)


def write_store(docs: DataFrame, folder: str, encoding: EncodingConfig) -> None:
    """Tokenize each ``text`` in full and write the token ids to an empty folder, sorted by ascending ``doc_id``.

    A null or empty text encodes to just the end id. Null ``doc_id`` values sort last, ties are broken
    by a hash of the text, and duplicate rows are preserved. Other columns are ignored, and an empty
    input produces an empty store. A document is never split across files.
    """
    folder = resolve_empty_folder(docs.sparkSession, folder)
    # Duplicate rows can be written in any order, so add the source partition id to let range partitioning split them.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
    text = to_utf8_bytes(make_valid_utf8("text")).alias("text")
    source_partition = spark_partition_id().alias("origin")
    texts_df = docs.select(col("doc_id").cast("long"), text, source_partition)
    write_partition = partial(
        _write_partition, folder, Vocabulary.load(encoding.tokenizer_file), encoding
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = pin(
        sorted_df.mapInArrow(
            write_partition, "file string, n_documents long, n_tokens long"
        )
    )
    manifest_df = SlicedWindow.measure(files_df, [], ["file"]).scan(
        files_df, {"start": sum_before(col("n_tokens"))}
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``n_documents``, ``n_tokens`` and ``start`` offset of each token file."""
    folder = HadoopFileSystem(spark).qualified(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return manifest_df.withColumn("path", concat(lit(f"{folder}/"), "file")).drop(
        "file"
    )


def _read_documents(
    with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(entry["path"]) as file:
            token_file = TokenFile(file)
            documents = token_file.documents()
            sizes = np.diff(documents["end"], prepend=0)
            starts = documents["end"] - sizes
            for span in slice_by_size(sizes, _TOKENS_PER_STEP):
                offsets = sizes_to_offsets(sizes[span])
                ids = token_file.read(int(starts[span.start]), int(offsets[-1]))
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"][span].copy(),
                        mask=documents["unnamed"][span].copy(),
                    ),
                    "start": entry["start"] + starts[span],
                    "n_tokens": sizes[span],
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.astype(np.int64)
                    )
                yield pa.record_batch(columns)


def read_documents(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, optionally, ``ids``.

    The checksum is computed at read time, over the ids as little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<long>" if with_ids else ""
    )
    num_partitions = min(
        manifest_df.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest_df.repartition(max(num_partitions, 1)).mapInArrow(
        partial(_read_documents, with_ids), schema
    )


def _read_token_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = []
        for path, requests in groupby(
            batch.to_pylist(), lambda request: request["path"]
        ):
            with open_file(path) as file:
                token_file = TokenFile(file)
                ids += [
                    token_file.read(request["position"] - request["start"])[0]
                    for request in requests
                ]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": np.array(ids, np.int64)}
        )


def read_tokens_at(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct in-range ``position``, without decoding neighbouring tokens."""
    block_div_sql = f"DIV {_TOKENS_PER_STEP}"
    files_by_block_df = (
        read_manifest(positions_df.sparkSession, folder)
        .selectExpr(
            f"explode(sequence(start {block_div_sql}, (start + n_tokens - 1) {block_div_sql})) AS block",
            "struct(*) AS file",
        )
        .groupBy("block")
        .agg(collect_list("file").alias("files"))
    )
    distinct_positions_df = positions_df.selectExpr(
        "bigint(position)", f"position {block_div_sql} AS block"
    ).distinct()
    requests_df = size_aware_join(
        distinct_positions_df, pin(files_by_block_df), ["block"], "inner"
    ).selectExpr(
        "position",
        "inline(filter(files, file -> position - file.start BETWEEN 0 AND file.n_tokens - 1))",
    )
    salted_df = requests_df.repartition(
        "path", pmod(F.hash("position"), lit(_TASKS_PER_FILE))
    )
    return salted_df.sortWithinPartitions("position").mapInArrow(
        _read_token_batches, "position long, token_id long"
    )
