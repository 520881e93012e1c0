"""Read, deduplicate and write web archives in the WARC 1.1 format (ISO 28500).

Payloads are compared by digest, so only headers are shuffled to find duplicates. A duplicate is stored
as a revisit record, which references the response that holds its payload.
"""

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    isnull,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm.batches import MAX_SLICE_BYTES, slice_texts_by_bytes, to_utf8_bytes
from ebbline.llm.frames import size_aware_join
from ebbline.llm.shared_files import create_file, resolve_empty_folder, open_file
from ebbline.operators.skew import lookup_join
from ebbline.sources.scratch import pin

DIGEST_PREFIX = "sha1:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each string column of a record to its WARC header field.
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_PAGE_ID_FIELD = "Page-ID"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(_WARC_HEADER_FIELDS, pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADERS_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IS_RESPONSE = "record_type = 'response'"
_IS_REVISIT = "record_type = 'revisit'"


def _compute_digest(data: bytes) -> str:
    return DIGEST_PREFIX + b32encode(hashlib.sha1(data).digest()).decode()


def _digest_column(data: Column) -> Column:
    """Native Spark equivalent of ``_compute_digest``. Every ten hex digits convert to eight base32 digits."""
    chunks = [
        lpad(conv(substring(sha1(data), start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    base32_digest = translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return concat(lit(DIGEST_PREFIX), base32_digest)


def _with_record_id(records_df: DataFrame) -> DataFrame:
    """Set ``record_id`` to a deterministic, content-based UUID, so that task retries produce the same ids."""
    content_hash = md5(
        to_json(struct("record_type", "page_id", "url", "date", "payload_digest"))
    )
    urn = regexp_replace(
        content_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return records_df.withColumn("record_id", urn)


def build_response_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``. ``captured_at`` must be in UTC.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored.
    """
    payload = to_utf8_bytes("html")
    responses_df = pages_df.select(
        col("page_id").cast("long"),
        lit("response").alias("record_type"),
        lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("url"),
        lit(_HTTP_RESPONSE_CONTENT_TYPE).alias("content_type"),
        _digest_column(payload).alias("payload_digest"),
        *[
            lit(None).cast("string").alias(name)
            for name in _WARC_HEADER_FIELDS
            if name.startswith("refers_to")
        ],
        format_string(_HTTP_HEADERS_TEMPLATE, octet_length(payload))
        .cast("binary")
        .alias("http_headers"),
        payload.alias("payload"),
    )
    return _with_record_id(responses_df).select(*_RECORD_SCHEMA.names)


def resolve_revisits(records_df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return response and revisit headers, each joined to the first response with the same digest as ``original``.

    The ``original`` struct holds that response's ``page_id``, ``date``, ``url``, ``record_id`` and
    ``payload_bytes``, and is null if no response of at least ``min_bytes`` has the digest. Responses are
    ordered by page id (nulls last), then date and URL. The join avoids shuffling heavily skewed digests.
    """
    headers_df = pin(
        records_df.filter(f"{_IS_RESPONSE} OR {_IS_REVISIT}").select(
            *_RECORD_SCHEMA.names[:-1],
            octet_length("payload").cast("long").alias("payload_bytes"),
        )
    )
    sort_key = struct(
        isnull("page_id").alias("unnumbered"),
        "page_id",
        "date",
        "url",
        "record_id",
        "payload_bytes",
    )
    originals_df = (
        headers_df.filter(expr(_IS_RESPONSE) & (col("payload_bytes") >= min_bytes))
        .groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"))
    )
    return lookup_join(
        headers_df.drop("payload_bytes"), originals_df, ["payload_digest"]
    )


def deduplicate(records_df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads, returning the response and revisit records with regenerated ids.

    For each payload of at least ``min_bytes``, the first response is kept, later responses become
    revisits of it, and existing revisits are updated to reference it. A revisit whose payload is not in
    the input keeps its references. Exact duplicate records are preserved and get the same record type.
    An empty input produces an empty result.
    """
    records_df = _with_record_id(records_df.select(*_RECORD_SCHEMA.names))
    duplicates_df = pin(
        resolve_revisits(records_df, min_bytes).filter(
            f"{_IS_REVISIT} OR record_id != original.record_id"
        )
    )
    duplicate_ids_df = duplicates_df.filter(_IS_RESPONSE).select("record_id").distinct()
    responses_df = size_aware_join(
        records_df.filter(_IS_RESPONSE), duplicate_ids_df, ["record_id"], "anti"
    )
    revisits_df = duplicates_df.withColumns(
        {
            "record_type": lit("revisit"),
            "refers_to_id": coalesce("original.record_id", "refers_to_id"),
            "refers_to_url": coalesce("original.url", "refers_to_url"),
            "refers_to_date": coalesce("original.date", "refers_to_date"),
            "payload": lit(b""),
        }
    )
    return responses_df.unionByName(_with_record_id(revisits_df).drop("original"))


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, percent-encoding control characters in fields to prevent header injection."""
    fields = {
        **fields,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    ]
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def _serialize_row(record: Mapping) -> bytes:
    fields = {field: record[column] for column, field in _WARC_HEADER_FIELDS.items()}
    fields[_PAGE_ID_FIELD] = record["page_id"]
    fields["WARC-Profile"] = (
        REVISIT_PROFILE if record["record_type"] == "revisit" else None
    )
    return _serialize_record(fields, record["http_headers"] + record["payload"])


def _serialize_warcinfo(path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, path).urn}>",
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: ebbline\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archive(
    folder: str, gzip_level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        row
        for batch in batches
        for span in slice_texts_by_bytes(batch["payload"])
        for row in batch[span].to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    file_name = f"archive-{TaskContext.get().partitionId():07d}.warc.gz"
    compress = partial(gzip.compress, compresslevel=gzip_level, mtime=0)
    with create_file(f"{folder}/{file_name}") as stream:
        stream.write(
            compress(_serialize_warcinfo(f"{folder}/{file_name}", first_record["date"]))
        )
        for record_count, record in enumerate(chain([first_record], records), 1):
            stream.write(compress(_serialize_row(record)))
    yield pa.record_batch({"file": [file_name], "records": [record_count]})


def write_archives(records_df: DataFrame, folder: str, gzip_level: int = 3) -> None:
    """Stream each partition to a ``.warc.gz`` file in an empty folder, with one gzip member per record.

    Once all files are complete, they are listed in the folder's ``_manifest`` Parquet table.
    """
    folder = resolve_empty_folder(records_df.sparkSession, folder)
    block_columns = {
        name: coalesce(name, lit(b"")) for name in ("http_headers", "payload")
    }
    filled_df = records_df.select(*_RECORD_SCHEMA.names).withColumns(block_columns)
    manifest_df = filled_df.mapInArrow(
        partial(_write_archive, folder, gzip_level), "file string, records long"
    )
    manifest_df.write.parquet(f"{folder}/_manifest")


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict:
    record = {
        column: fields.get(field.lower())
        for column, field in _WARC_HEADER_FIELDS.items()
    }
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    payload_offset = 0
    if (record["content_type"] or "").lower().startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        payload_offset = blank_line.end() if blank_line else len(block)
    record |= {
        "page_id": page_id and int(page_id),
        "http_headers": block[:payload_offset],
        "payload": block[payload_offset:],
    }
    if record["record_type"] == "response":
        record["payload_digest"] = _compute_digest(record["payload"])
    return record


def _read_records(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 16
        )
        while line := stream.readline():
            if line.strip():
                fields = _read_fields(stream)
                content_length = fields.get("content-length", "")
                if not (line.startswith(b"WARC/") and content_length.isdigit()):
                    raise ValueError(f"{path} holds something that is no WARC record")
                if len(block := stream.read(int(content_length))) < int(content_length):
                    raise ValueError(f"{path} ends inside a record")
                yield _parse_record(fields, block)


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffer, buffered_bytes = [], 0
    for record in chain.from_iterable(map(_read_records, paths)):
        buffer.append(record)
        buffered_bytes += len(record["payload"]) + 512
        if buffered_bytes >= 4 * MAX_SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files in a folder. Each file is streamed by a single task.

    Response digests are recomputed from the payload. A corrupt file raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
