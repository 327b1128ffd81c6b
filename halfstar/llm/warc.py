"""Read and write web archive (WARC) files.

Each task streams whole files through PyArrow's file systems, so memory usage scales with the largest record, not the
largest file. Paths use Spark's format with a scheme from `ARROW_SCHEMES`; unsupported schemes fail fast.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import CHUNK_BYTES
from halfstar.llm.corpus import join_measured
from halfstar.llm.warc_records import (
    Record,
    encode_record,
    labelled_digest,
    parse_digest,
    read_records,
)
from halfstar.sources.files import qualify_path

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}
MIN_REVISIT_BYTES = 1000

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)

_BUFFER_BYTES = 1 << 20
_RECORD_OVERHEAD_BYTES = 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_ESCAPES = {code_point: f"%{code_point:02X}" for code_point in [*range(0x21), 0x7F]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` files in a folder or glob into one `RECORD_SCHEMA` row per record.

    The result is empty if no files match. Block and payload digests are verified. A record that fails verification
    or is truncated or malformed has ``error`` set, and the rest of its file is still read. ``payload_digest`` is
    lowercase hex. Revisit records have a null ``payload`` but report the size and digest of the referenced payload.
    """
    to_arrow_uri(qualify_path(spark, path))
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    return files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return the files written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the rest as revisit records. Rows tied on that id are all responses, and null ids rank lowest. Null html
    becomes an empty payload, a null url becomes ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Large pages are never split across records. Other columns are ignored, and empty input produces
    no archive files. The output is complete once ``_files/_SUCCESS`` exists.
    """
    to_arrow_uri(folder := qualify_path(pages.sparkSession, folder))
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicate_payloads = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("n"))
        .where("n > 1")
    )
    records = join_measured(
        pages, duplicate_payloads, "content", extra_bytes=length("content")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_file, folder, date)
    files = records.select("page_id", "url", "payload", "response_id").mapInArrow(
        write, "file string, n_records long"
    )
    files.write.parquet(f"{folder}/_files")
    return pages.sparkSession.read.schema(files.schema).parquet(
        f"{folder}/_files/*.parquet"
    )


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified Spark path to a percent-encoded URI with the matching PyArrow scheme."""
    scheme, _, rest = path.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Archives cannot be streamed at {path}; the scheme must be one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, location = _resolve_filesystem(path)
        with io.BufferedReader(
            file_system.open_input_file(location), _BUFFER_BYTES
        ) as file:
            for record in read_records(file):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"") + _RECORD_OVERHEAD_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    headers = record.headers
    if headers.get("warc-type") == "revisit" or record.payload is None:
        payload = None
        size = _parse_long(record.http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "")
    else:
        payload = record.payload
        size = len(record.payload)
        digest = headers.get("warc-payload-digest") or labelled_digest(payload)
    return {
        "file": path,
        "offset": record.offset,
        "compressed_bytes": record.size,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_long(headers.get("page-id")),
        "refers_to": _parse_long(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": _digest_to_hex(digest),
        "payload": payload,
        "headers": list(headers.items()),
        "error": record.error,
    }


def _parse_long(text: str | None) -> int | None:
    with suppress(ValueError):
        if text is not None and -(2**63) <= int(text) < 2**63:
            return int(text)
    return None


def _digest_to_hex(digest: str) -> str | None:
    with suppress(ValueError):
        return parse_digest(digest)[1].hex()
    return None


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file, then rename it so failed or duplicate task attempts are safe."""
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{location}/.{uuid.uuid4().hex}.open"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(date, **page))
            n_records += 1
    file_system.move(temp_path, f"{location}/{name}")
    yield pa.record_batch({"file": [f"{folder}/{name}"], "n_records": [n_records]})


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
) -> bytes:
    digest = labelled_digest(payload)
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (url or "about:blank").translate(_URL_ESCAPES),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if response_id in (None, page_id):
        return encode_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, response_id, digest),
        "Refers-To-Page-ID": response_id,
    }
    return encode_record(headers | revisit_headers, http_head)


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(path))
