"""Write web archives (WARC 1.1) and read them through a Parquet index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest. Readers
filter the index, sort the byte ranges, and coalesce nearby ranges into a single read::

    <folder>/archives/*.warc.gz
    <folder>/index/*.parquet

Each task attempt writes its own files, but Spark commits the index rows of exactly one attempt, so the index is the
source of truth for the archive's contents. The folder can be on any file system supported by both Spark and pyarrow.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import CHUNK_BYTES
from martwright.llm.columns import digest, text_or_empty
from martwright.llm.sizing import broadcast_if_small, workspace
from martwright.operators.joins import lookup
from martwright.sources.files import HadoopFileSystem

ARCHIVE_BYTES = 2**30
# Ranges are coalesced if they are at most MAX_GAP_BYTES apart and the combined read fits in MAX_READ_BYTES.
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 8 * 2**20

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31
_BYTES_PER_TASK = 32 * 2**20

Row = dict[str, Any]


class CorruptRecordError(ValueError):
    """Raised when a record cannot be parsed or does not match its index entry."""


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest id becomes the ``response``, and the others become ``revisit`` records that
    refer to it. Duplicate rows each get a record of the same type. Null ids sort lowest, and a null URL is written as
    ``about:blank``.

    :param captured_at: the capture timestamp of the records, in UTC.
    """
    spark = pages.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    payload = text_or_empty("html").cast("binary")
    content_hash = digest(payload).alias("content")
    pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _batches_to_rows(batches)
        for first_row in rows:
            yield from _rows_to_batches(
                _write_file(
                    chain([first_row], rows), folder, captured_at, archive_bytes
                ),
                schema,
            )

    with workspace(spark) as scratch:
        candidates = pages.where(F.length("payload") >= min_revisit_bytes).select(
            "content", "page_id", "url"
        )
        originals = candidates.groupBy("content").agg(
            F.max(struct("page_id", "url")).alias("original"), count("*")
        )
        originals = (
            originals.toDF("content", "original", "pages")
            .where("pages > 1")
            .drop("pages")
        )
        originals = broadcast_if_small(
            originals, scratch, octet_length(text_or_empty("original.url"))
        )
        index = (
            pages.join(originals, "content", "left")
            .drop("content")
            .mapInArrow(write_partition, INDEX_SCHEMA)
        )
        index.write.parquet(f"{folder}/index", mode="errorifexists")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the records whose index rows match ``where``, using ``RECORD_SCHEMA``. Revisits have a null payload.

    The record type, reference, digest and payload are read from the archive. A digest mismatch fails the job.
    """
    return _fetch_records(read_index(spark, folder).where(where), folder)


def read_pages(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the pages whose index rows match ``where``, resolving revisits."""
    index = read_index(spark, folder)
    selected = index.where(where)
    responses = index.where("record_type = 'response'").groupBy(
        col("page_id").alias("refers_to"), "payload_digest"
    )
    ranges = responses.agg(F.min(struct("file", "offset", "length")).alias("range"))
    revisits = lookup(
        selected.where("record_type = 'revisit'"),
        ranges,
        ["refers_to", "payload_digest"],
        "inner",
    )
    resolved_revisits = revisits.select("page_id", "url", "payload_digest", "range.*")
    entries = (
        selected.where("record_type = 'response'")
        .select(*resolved_revisits.columns)
        .union(resolved_revisits)
    )
    return _fetch_records(entries, folder).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def coalesce_ranges(
    ranges: Iterable[Row], max_gap: int = MAX_GAP_BYTES, max_read: int = MAX_READ_BYTES
) -> Iterator[list[Row]]:
    """Group one file's ranges, sorted by ``offset``, into reads. Gaps and duplicates count towards ``max_read``."""
    group: list[Row] = []
    end = size = 0
    for row in ranges:
        gap = max(row["offset"] - end, 0)
        if group and (gap > max_gap or size + gap + row["length"] > max_read):
            yield group
            group = []
        size = row["length"] + (size + gap if group else 0)
        end = row["offset"] + row["length"]
        group.append(row)
    if group:
        yield group


def _write_file(
    pages: Iterator[Row], folder: str, captured_at: datetime, archive_bytes: int
) -> Iterator[Row]:
    """Write pages to a new WARC file until it reaches ``archive_bytes``, and yield their index rows."""
    file_name, offset = f"{uuid4().hex}.warc.gz", 0
    fs, archive_dir = _resolve_file_system(f"{folder}/archives")
    fs.create_dir(archive_dir)
    with fs.open_output_stream(
        f"{archive_dir}/{file_name}", compression=None, buffer_size=2**20
    ) as file:
        for page in pages:
            entry, record = _record(page, captured_at)
            length = file.write(zlib.compress(record, level=3, wbits=_GZIP_WBITS))
            yield entry | {"file": file_name, "offset": offset, "length": length}
            offset += length
            if offset >= archive_bytes:
                return


def _record(page: Row, captured_at: datetime) -> tuple[Row, bytes]:
    """Build the index entry and the serialized WARC record for a page."""
    payload = page["payload"]
    original = page["original"]
    payload_digest = _sha1(page["payload"])
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{payload_digest}>",
        "WARC-Date": captured_at.isoformat(timespec="seconds") + "Z",
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{original['page_id']}:{payload_digest}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    entry = {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": original["page_id"] if is_revisit else None,
        "payload_digest": payload_digest,
        "payload_bytes": len(payload),
    }
    return entry, f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for index entries. Sorted ranges are balanced across tasks, even if many rows share a range."""
    spark = entries.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_ranges(ranges: Iterator[Row]) -> Iterator[Row]:
        fs, archive_dir = _resolve_file_system(f"{folder}/archives")
        for file_name, file_ranges in groupby(ranges, itemgetter("file")):
            with fs.open_input_file(f"{archive_dir}/{file_name}") as file:
                for group in coalesce_ranges(file_ranges):
                    start = group[0]["offset"]
                    buffer = memoryview(
                        file.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    yield from (
                        _parse_record(
                            buffer[row["offset"] - start :][: row["length"]], row
                        )
                        for row in group
                    )

    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    ranges = entries.select(
        "file", "offset", "length", "page_id", "url", "payload_digest"
    )
    sorted_ranges = ranges.repartitionByRange(
        num_partitions, "file", "offset", "page_id"
    ).sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(
        lambda batches: _rows_to_batches(
            read_ranges(_batches_to_rows(batches)), schema
        ),
        RECORD_SCHEMA,
    )


def _parse_record(gzip_member: memoryview, entry: Row) -> Row:
    location = f"{entry['file']} at byte {entry['offset']}"
    try:
        warc_header, _, body = zlib.decompress(
            gzip_member, wbits=_GZIP_WBITS
        ).partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
        )
        block = body[: int(fields["Content-Length"])]
        header_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"{location} holds no record") from error
    is_revisit = fields["WARC-Type"] == "revisit"
    payload = None if is_revisit else block.partition(b"\r\n\r\n")[2]
    if header_digest != entry["payload_digest"] or not (
        is_revisit or _sha1(payload) == header_digest
    ):
        raise CorruptRecordError(
            f"{location} holds another payload than the index says"
        )
    return {
        "page_id": entry["page_id"],
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields["WARC-Refers-To"].split(":")[2]) if is_revisit else None
        ),
        "payload_digest": header_digest,
        "payload": payload,
    }


def _sha1(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_PUNCTUATION) if url else "about:blank"


def _resolve_file_system(url: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URL to a pyarrow file system and path. Hadoop URLs are unescaped and use ``s3a`` for S3."""
    parts = urlsplit(quote(url, safe="/:@"))
    return FileSystem.from_uri(
        f"{'s3' if parts.scheme == 's3a' else parts.scheme}://{parts.netloc}{parts.path}"
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _rows_to_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += 1024 + len(row.get("payload") or b"")
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
