"""Tests for reading and writing WARC files. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest

from shoptrail.llm import queries
from shoptrail.llm.warc import read_warc, with_originals, write_warc
from shoptrail.llm.warc_records import encode_record, read_records
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    PAGE_SCHEMA,
    assert_matches_corpus_sql,
    with_clashing_columns,
)

CAPTURE_TIME = datetime(2025, 4, 7, 10, tzinfo=UTC)
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    actual = queries.archived_pages(spark, corpus_dir)
    assert_matches_corpus_sql(actual, queries.ARCHIVED_PAGES_SQL, corpus_dir)


def test_edge_case_pages_round_trip(spark, tmp_path, at_scale):
    large = "é" * 500
    small = "x" * 999
    huge = Random(0).randbytes(400_000).hex()
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages_and_original_ids = [
        ((1, "http://a/1", large), 3),
        ((None, "http://a/none", large), 3),
        ((3, "http://a/3", large), None),
        ((3, "http://a/3", large), None),
        ((4, "http://a/4", small), None),
        ((5, "http://a/5", small), None),
        ((6, None, None), None),
        ((7, "http://ä/ x\r\nWARC-Type: revisit", fake_record), None),
        ((8, "http://a/8", huge), None),
    ]
    pages = with_clashing_columns(
        make_df(spark, [page for page, _ in pages_and_original_ids], PAGE_SCHEMA)
    )
    output_dir = str(tmp_path / "my archives")
    assert write_warc(pages, output_dir, CAPTURE_TIME) == 9

    records = with_originals(read_warc(spark, output_dir), "page_id", "payload")
    sanitized_urls = {6: "about:blank", 7: "http://ä/%20x%0D%0AWARC-Type:%20revisit"}
    expected = [
        (
            page_id,
            sanitized_urls.get(page_id, url),
            (html or "").encode(),
            original_id,
            CAPTURE_TIME,
            None,
        )
        for (page_id, url, html), original_id in pages_and_original_ids
    ]
    columns = [
        "url",
        "coalesce(payload, original.payload)",
        "original.page_id",
        "date",
        "fault",
    ]
    assert_same_rows(records.selectExpr("page_id", *columns), expected)
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir, CAPTURE_TIME)


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    pages = make_df(
        spark, [(n, "http://a/", f"page {n}") for n in range(5)], PAGE_SCHEMA
    )
    write_warc(pages.coalesce(1), str(tmp_path), CAPTURE_TIME)
    (archive,) = map(Path.read_bytes, tmp_path.iterdir())
    for row in read_warc(spark, str(tmp_path)).collect():
        record = zlib.decompressobj(31).decompress(archive[row.offset :])
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.endswith(b"Content-Length: %d" % len(block))
        assert block.endswith(b"\r\n\r\npage %d" % row.page_id)


def test_empty_input_returns_no_records(spark, tmp_path):
    make_df(spark, [], PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_corrupt_record(b"sound", b"wrong"), "block digest"),
        (
            make_corrupt_record(
                b"resource", b"resource\r\nWARC-Payload-Digest: sha256:00"
            ),
            "payload digest",
        ),
        (
            make_corrupt_record(
                b"resource", b"resource\r\nWARC-Payload-Digest: SHA-256:00"
            ),
            "payload digest",
        ),
        (make_corrupt_record(b"Length: 5", b"Length: 4"), "length"),
        (make_corrupt_record(b"Length: 5", b"Length: 999999999999999"), "length"),
        (make_corrupt_record(b"Length: 5", b"Length: -5"), "length"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD[:-5] + b"wrong", "gzip"),
        (VALID_RECORD[:40], "gzip"),
        (b"\x1f\x8b\x08 noise" * 20_000, "gzip"),
    ],
    ids=range(10),
)
def test_reader_reports_corrupt_record_and_continues(damaged, fault):
    records = list(read_records(io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)))
    assert [record.fault for record in records] == [None, fault, None]
    assert [record.offset for record in records] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + damaged),
    ]


def test_truncated_archive_loses_only_last_record():
    for end in range(1, len(VALID_RECORD)):
        first, last = read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:end]))
        assert (first.payload, first.fault, last.fault) == (b"sound", None, "gzip")


def test_parses_folded_and_mixed_case_headers():
    record = (
        b"WARC/1.0\r\nwarc-TYPE: meta\r\n\tdata\r\ncontent-length:2\r\n\r\nok\r\n\r\n"
    )
    (parsed,) = read_records(io.BytesIO(gzip.compress(record)))
    assert (parsed.headers["warc-type"], parsed.payload, parsed.fault) == (
        "meta data",
        b"ok",
        None,
    )


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_http_payload_starts_after_first_blank_line(line_end):
    body = b"\n<p>one\r\n\r\ntwo"
    digest = f"SHA-256:{hashlib.sha256(body).hexdigest()}"
    headers = {"Content-Type": "Application/HTTP", "WARC-Payload-Digest": digest}
    message = line_end.join([b"HTTP/1.0 200 OK", b"Server: old", b"", body])
    (parsed,) = read_records(io.BytesIO(encode_record(headers, message)))
    assert (parsed.payload, parsed.fault) == (body, None)
