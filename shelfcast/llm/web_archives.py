"""Write web pages to ``.warc.zst`` archives and read them back as a DataFrame.

Tasks stream the archives through PyArrow's file systems one record at a time, so the directory must
be on storage that is accessible to every executor.
"""

import datetime as dt
import io
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.warc_format import (
    ArchiveEncoder,
    ArchiveError,
    format_record,
    read_frames,
)
from shelfcast.operators.joins import as_lookup
from shelfcast.runtime import files
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.shipping import ship_library

SUFFIX = ".warc.zst"

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_FRAME_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_BATCH_BYTES = 8 * 1024 * 1024
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for payload deduplication, compression and archive file rollover."""

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 * 1024 * 1024
    level: int = 3
    dictionary_bytes: int = 64 * 1024
    dictionary_sample_bytes: int = 2 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: dt.datetime,
    settings: ArchiveSettings = ArchiveSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page to a new directory; return each archive's path, records and bytes.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record, and the others become revisit records that refer to it.
    The id is stored in the ``Page-ID`` header. An archive is moved to its final path only once
    complete, and a retried task overwrites its own archives, so the returned archives contain every
    page exactly once.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Payloads
    are never truncated. Rows tied for the smallest id are all responses. A page with a null id gets
    no ``Page-ID`` and is never referenced. Other columns are not read. Empty input produces no
    archives.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(url_col).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.octet_length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url"))).alias(
                "original"
            ),
            F.count("*").alias("count"),
        )
        .where(F.col("count") > 1)
    )
    captures = hashed_pages.join(
        as_lookup(originals.drop("count"), "originals"), "digest", "left"
    )

    output_uri = files.qualify_path(spark, output_dir)
    warc_date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_build_record(page, warc_date) for page in _rows(batches))
        prefix = files.join(output_uri, f"part-{TaskContext.get().partitionId():05}")
        yield pa.RecordBatch.from_pylist(
            list(_write(records, prefix, settings)), _ARCHIVE_SCHEMA
        )

    ship_library(spark)
    return materialize(
        captures.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA)),
        "archives",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under a directory."""
    reader = spark.read.options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    return reader.format("binaryFile").load(input_dir).select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read each archive in the ``path`` column within a single task, returning one row per record.

    Each row has the ``path``, the frame's ``offset`` and ``length``, the ``headers`` keyed by
    lowercase name, the ``payload`` and a null ``problem``. Checksums, the version line, mandatory
    headers, the content length and any digests are validated. In ``strict`` mode a validation
    failure raises an error; otherwise it yields a row with a ``problem`` and no headers or payload,
    and reading continues.

    Null paths are skipped and duplicate paths are read once. Empty archives or input yield no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for archive in _rows(batches)
            for row in _read_archive(archive["path"], strict)
        )
        while batch := _take_batch(
            rows, _BATCH_BYTES, lambda row: 1024 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(batch, _FRAME_SCHEMA)

    ship_library(archives.sparkSession)
    paths = archives.select("path").dropna().distinct()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_FRAME_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record a revisit refers to, or null.

    The input must have a ``headers`` column. It is materialized first so that the archives are
    read only once.
    """
    materialized = materialize(records.drop("original"), "records")
    headers = F.col("headers")
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    originals = (
        materialized.where(~is_revisit)
        .select(
            F.struct(headers["warc-record-id"].alias("record_id"), *columns).alias(
                "original"
            )
        )
        .groupBy("original.record_id")
        .agg(F.first("original").alias("original"))
        .select("original")
    )
    revisits = materialized.where(is_revisit).join(
        materialize(originals, "originals"),
        headers["warc-refers-to"] == F.col("original.record_id"),
        "left",
    )
    return revisits.unionByName(
        materialized.where(~is_revisit), allowMissingColumns=True
    )


def _build_record(page: dict, warc_date: str) -> bytes:
    def build_id_and_uri(capture: dict) -> tuple[str, str]:
        uri = quote(capture["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]")
        record_key = f"{uri} {capture['id']} {warc_date} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", uri

    record_id, uri = build_id_and_uri(page)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers["Page-ID"] = quote(str(page["id"]))
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    original = page["original"]
    if original is None or original["id"] == page["id"]:
        return format_record(headers, http_header + page["payload"])

    original_id, original_uri = build_id_and_uri(original)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(headers | revisit_headers, http_header)


def _write(
    records: Iterator[bytes], prefix: str, settings: ArchiveSettings
) -> Iterator[dict]:
    samples = _take_batch(records, settings.dictionary_sample_bytes, len)
    encoder = ArchiveEncoder(samples, settings.dictionary_bytes, settings.level)
    frames = map(encoder.frame, itertools.chain(samples, records))
    for file_index, first_frame in enumerate(frames):
        path = f"{prefix}-{file_index:03}{SUFFIX}"
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        temp_path = f"{fs_path}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            num_records, num_bytes = 1, stream.write(encoder.opening + first_frame)
            while num_bytes < settings.archive_bytes and (frame := next(frames, None)):
                num_records, num_bytes = num_records + 1, num_bytes + stream.write(
                    frame
                )
        fs.move(temp_path, fs_path)
        yield {"path": path, "records": num_records, "bytes": num_bytes}


def _read_archive(path: str, strict: bool) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), 2**20) as archive:
        for frame in read_frames(archive):
            if frame.problem and strict:
                raise ArchiveError(f"{path} at byte {frame.offset}: {frame.problem}")
            yield {"path": path, **frame._asdict()}


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the file system and path, escaping Hadoop's unescaped URIs as PyArrow requires."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _take_batch(
    items: Iterator, size_limit: int, size_fn: Callable[[Any], int]
) -> list:
    """Take items up to and including the one that makes the total size reach ``size_limit``."""
    batch = []
    for item in items:
        batch.append(item)
        if (size_limit := size_limit - size_fn(item)) <= 0:
            break
    return batch
