"""All pages and archives in this file, the damaged ones included, are made up for the tests."""

import gzip
import zlib

import pytest

from ebbline.llm import warc
from tests.llm.support import edge_case_texts, with_conflicting_columns
from tests.support import NOW, to_multiset, frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def archived(spark, output_dir, pages, min_bytes=0):
    responses_df = warc.build_response_records(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, pages)), NOW
    )
    warc.write_archives(warc.deduplicate(responses_df, min_bytes), str(output_dir))
    return warc.read_archives(spark, str(output_dir))


def test_payloads_are_deduplicated_and_recoverable(session, tmp_path):
    bodies = [
        *edge_case_texts(),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
        *["common"] * 60,
        "x" * 700_000,
    ]
    pages = [
        (900 - i, f"https://example.org/{i}", body) for i, body in enumerate(bodies)
    ]
    records = (
        archived(session, tmp_path / "two words", pages)
        .filter("record_type != 'warcinfo'")
        .collect()
    )
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    originals = {
        record.page_id: responses[record.refers_to_id or record.record_id]
        for record in records
    }
    min_id_by_body = {body or "": page_id for page_id, _, body in pages}
    assert len({record.record_id for record in records}) == len(pages) and len(
        responses
    ) == len(min_id_by_body)
    assert {
        page_id: (original.page_id, original.payload.decode())
        for page_id, original in originals.items()
    } == {
        page_id: (min_id_by_body[body or ""], body or "") for page_id, _, body in pages
    }
    assert not any(
        record.payload for record in records if record.record_type == "revisit"
    )


def test_handles_small_payloads_duplicate_rows_and_unusual_headers(spark, tmp_path):
    pages = [(1, None, "ab"), (2, "a\r\nWARC-Type: x", "ab"), (None, "n", "abc")]
    pages += [(3, "é", "abc"), (4, "", "abc")] * 2
    resolved_df = warc.resolve_revisits(
        archived(spark, tmp_path, pages, min_bytes=3), min_bytes=3
    )
    assert to_multiset(
        resolved_df.select("page_id", "url", "record_type", "original.page_id")
    ) == to_multiset(
        [
            (1, "about:blank", "response", None),
            (2, "a%0D%0AWARC-Type: x", "response", None),
            (None, "n", "revisit", 3),
            *[(3, "é", "response", 3), (4, "", "revisit", 3)] * 2,
        ]
    )


def test_archive_has_one_gzip_member_per_record_and_is_never_overwritten(
    spark, tmp_path
):
    records_df = archived(spark, tmp_path, [(7, "https://example.org/", None)])
    (path,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(path.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    header, _, block = (
        gzip.decompress(decompressor.unused_data).decode().partition("\r\n\r\n")
    )
    assert f"WARC-Payload-Digest: {EMPTY_DIGEST}\r\n" in header and header.endswith(
        f"Content-Length: {len(block) - 4}"
    )
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "Content-Length: 0" + "\r\n" * 4
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records_df, str(tmp_path))


def build_external_record(record_type, day, block, digest="sha1:UNKNOWN"):
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2020-01-0{day}T00:00:00Z\r\nWARC-Record-ID: <urn:x:{day}>\r\n"
        f"WARC-Target-URI: u{day}\r\nWARC-Payload-Digest: {digest}\r\nWARC-Refers-To-Target-URI: elsewhere\r\n"
        f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    ).encode()


def test_deduplicates_external_archives_with_existing_revisits(spark, tmp_path):
    http_header = "HTTP/1.0 200 OK\r\n\r\n"
    records = [
        build_external_record("response", 2, http_header),
        build_external_record("response", 1, http_header),
        build_external_record("revisit", 3, http_header, EMPTY_DIGEST),
    ]
    records += [
        build_external_record("revisit", 4, http_header),
        build_external_record("request", 5, "GET /"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    warc.write_archives(
        warc.deduplicate(warc.read_archives(spark, str(tmp_path))),
        str(tmp_path / "_new"),
    )
    revisits_df = warc.read_archives(spark, str(tmp_path / "_new")).filter(
        "record_type = 'revisit'"
    )
    assert dict(revisits_df.select("url", "refers_to_url").collect()) == {
        "u2": "u1",
        "u3": "u1",
        "u4": "elsewhere",
    }


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(
        build_external_record("response", 1, "x" * 50)[:-20]
    )
    with pytest.raises(Exception, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).count()
