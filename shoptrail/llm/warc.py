"""Read and write WARC archives, with one task per file.

Files are streamed through ``pyarrow.fs``, so executors must be able to access the folder with it:
a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.folders import Folder
from shoptrail.llm.warc_records import (
    Record,
    format_digest,
    encode_record,
    read_records,
)
from shoptrail.llm.words import configure_arrow_batch_size
from shoptrail.plans.joins import join_lookup

MIN_REVISIT_BYTES = 1000

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\s\x00-\x1f\x7f]")
_BUFFER_BYTES = 4 << 20
_BATCH_ROWS = 4096

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one WARC record per page to an empty folder and return the record count.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest (``page_id``, ``url``) is
    written as a response, and the others as revisit records without a payload. Nulls sort lowest.
    Null html is written as empty, a null url as ``about:blank``, and duplicate rows as duplicate
    records. Each partition becomes one file, which is visible only once complete; a retried task
    overwrites it.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.create()
    configure_arrow_batch_size(pages.sparkSession)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    write_partition = partial(
        _write_file, folder=target.uri(), date=f"{captured.astimezone(UTC):%FT%TZ}"
    )
    joined = join_lookup(hashed_pages, originals, ["content"], "left")
    record_counts = joined.select("page", "payload", "original").mapInArrow(
        write_partition, "records long"
    )
    return record_counts.agg(F.zeroifnull(F.sum("records"))).first()[0]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files at or below ``path``, returning one row per record.

    ``fault`` is null for a valid record, and otherwise ``gzip``, ``version``, ``length``, ``block
    digest`` or ``payload digest``. Corrupt records and revisits have a null ``payload``; see
    :func:`with_originals`. Payloads are returned as captured, with any content encoding intact.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = (
        spark.read.format("binaryFile")
        .load(path, **options)
        .select("_metadata.file_path")
    )
    casts = {
        "page_id": F.col("page_id").try_cast("long"),
        "date": F.try_to_timestamp("date"),
    }
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA)).withColumns(
        casts
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``: a struct with ``columns`` of the response that a revisit refers to.

    It is null for other records and where that response is missing or corrupt. ``records`` is read
    several times, so materialize it first.
    """
    referenced_ids = (
        records.where("record_type = 'revisit'").select("refers_to_record").distinct()
    )
    responses = records.where("record_type = 'response' AND fault IS NULL").select(
        F.col("record_id").alias("refers_to_record"),
        F.struct(*columns).alias("original"),
    )
    join_keys = ["refers_to_record"]
    originals = join_lookup(
        responses, referenced_ids, join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    has_reference = F.isnotnull("refers_to_record")
    resolved = join_lookup(records.where(has_reference), originals, join_keys, "left")
    return records.where(~has_reference).unionByName(resolved, allowMissingColumns=True)


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    if (first_row := next(rows, None)) is None:
        return
    task, (fs, path) = TaskContext.get(), _open_filesystem(folder)
    filename = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{filename}.attempt-{task.taskAttemptId()}"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for row in chain([first_row], rows):
            archive.write(_encode_page(date, **row))
            record_count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"records": [record_count]})


def _encode_page(date: str, page: dict, payload: bytes, original: dict | None) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())
    http_headers = _HTTP_HEAD % len(payload)

    def make_record_id(page_key: dict) -> str:
        name = f"{date} {digest} {page_key['page_id']} {page_key['url']!r}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        _PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, page):
        return encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_headers)


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = _open_filesystem(uri)
        with fs.open_input_file(path) as archive:
            for record in read_records(io.BufferedReader(archive, _BUFFER_BYTES)):
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= _BUFFER_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(uri: str, record: Record) -> dict:
    get_header = record.headers.get
    has_payload = record.fault is None and get_header("warc-type") != "revisit"
    return {
        "file": uri,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": get_header(_PAGE_ID_HEADER.lower()),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": record.payload if has_payload else None,
        "fault": record.fault,
    }
