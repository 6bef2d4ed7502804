"""Read and write web pages as Zstandard-compressed WARC archives."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wordsway.execution import get_shuffle_partitions
from wordsway.llm.arrays import split_batches
from wordsway.llm.columns import text_or_empty
from wordsway.llm.grouping import aggregate_salted_groups, with_salt
from wordsway.llm.staging import hint_shuffle_hash, scratch
from wordsway.llm.warc_format import (
    FileBytes,
    Record,
    WarcError,
    format_record,
    read_archive,
    build_skippable_header,
    split_archive,
    start_archive,
)

# WARC extension fields for the page id and, on a revisit, the id of the original page.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
# The WARC standard's profile URI for a revisit with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 * 1024**2
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "error": pa.string(),
    }
)


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_hash = F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return df.withColumn("record_id", F.format_string("<urn:uuid:%s>", uuid))


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its ``original``, the page with the lowest id."""
    salted = with_salt(digests, "record_id")
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("unknown"), "page_id", "record_id", "url")
    )
    originals = aggregate_salted_groups(
        salted, ["digest"], original=(first_page, F.min), n=(F.count("*"), F.sum)
    )
    return (
        salted.join(originals.where("n > 1"), ["digest", "salt"])
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _fields(date: datetime) -> Column:
    is_revisit = F.isnotnull("original")
    timestamp = F.lit(date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        PAGE_ID: F.col("page_id").cast("string"),
        REFERS_TO_PAGE_ID: F.col("original.page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    field_map = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return F.map_filter(field_map, lambda _, value: value.isNotNull())


def _build_http_response() -> Column:
    """Build the HTTP response. A revisit has headers only, with the full payload's length."""
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
    body = F.when(F.isnull("original"), F.col("payload")).otherwise(F.lit(b""))
    return F.concat(
        F.format_string(header_template, F.length("payload")).cast("binary"), body
    )


def _build_archives(
    batches: Iterable[pa.RecordBatch], archive_bytes: int
) -> Iterator[bytearray]:
    """Compress a partition into complete archives, training the dictionary on its first records."""
    compressor, archive = None, bytearray()
    for batch in split_batches(batches, "block", _BATCH_BYTES):
        fields = map(dict, batch["fields"].to_pylist())
        records = list(map(format_record, fields, batch["block"].to_pylist()))
        if compressor is None:
            dictionary_frame, compressor = start_archive(records)
        for record in records:
            archive += (b"" if archive else dictionary_frame) + compressor.compress(
                record
            )
            if len(archive) >= archive_bytes:
                yield archive
                archive = bytearray()
    if archive:
        yield archive


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 1024**2,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the rest as revisits of it. Each part file is one archive. Spark's
    built-in sink commits the files, so any Hadoop file system works and a failed task leaves no
    partial archive.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a page
    larger than ``archive_bytes`` is not split. A null id is omitted from its record and sorts last.
    Duplicate rows produce duplicate records. Other columns are ignored. An empty DataFrame produces
    a directory with no records.
    """

    def to_archive_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The text sink appends a line feed to each row; a trailing skippable frame encloses it.
        for archive in _build_archives(batches, archive_bytes):
            yield pa.record_batch(
                {"archive": [bytes(archive + build_skippable_header(1))]}
            )

    df = _with_record_metadata(pages)
    with scratch(pages.sparkSession, "payload-digests") as materialize:
        digests = materialize(
            df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        records = df.join(
            hint_shuffle_hash(_find_revisits(digests)), "record_id", "left"
        ).select(
            _fields(date or datetime.now(UTC)).alias("fields"),
            _build_http_response().alias("block"),
        )
        archives = records.mapInArrow(to_archive_rows, "archive binary")
        writer = archives.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            output_dir, compression="none", lineSep="\n"
        )


@dataclass(frozen=True)
class _WarcReader:
    """Executor-side implementation of :func:`read_warc`."""

    strict: bool
    max_record_bytes: int
    split_bytes: int
    filesystem: FileSystem | None

    def read_files(self, files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self._batched(
            (path.as_py(), record)
            for batch in files
            for path, content in zip(*batch.columns)
            for record in read_archive(
                memoryview(content.as_buffer()), self.max_record_bytes
            )
        )

    def split_files(self, files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in files for path in batch["path"].to_pylist()):
            with self._open(path) as file:
                starts, stops = zip(*split_archive(FileBytes(file), self.split_bytes))
            yield pa.record_batch(
                {"path": [path] * len(starts), "start": starts, "stop": stops}
            )

    def read_ranges(self, ranges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, stop in (
            row.values() for batch in ranges for row in batch.to_pylist()
        ):
            with self._open(path) as file:
                records = read_archive(
                    FileBytes(file), self.max_record_bytes, start, stop
                )
                yield from self._batched((path, record) for record in records)

    def _open(self, path: str) -> pa.NativeFile:
        # Arrow paths have no scheme. They include an object store's bucket, but not a NameNode.
        prefix = (
            r"^\w+:(//[^/]*)?" if self.filesystem.type_name == "hdfs" else r"^\w+:(//)?"
        )
        return self.filesystem.open_input_file(re.sub(prefix, "", path))

    def _batched(
        self, records: Iterable[tuple[str, Record]]
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path, record in records:
            if record.error and self.strict:
                raise WarcError(f"{path}, byte {record.offset}: {record.error}")
            rows.append({"path": path, **record._asdict()})
            batch_bytes += 1024 + len(record.block or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = 1024**3,
    split_bytes: int = 64 * 1024**2,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Read the Zstandard WARC archives under ``path``, returning one row per record.

    The columns are the archive ``path``, the frame ``offset``, ``fields`` keyed by lowercase name,
    ``http_head`` if the block is an HTTP message, ``payload`` and ``error``. Checksums, versions,
    required fields, lengths and block digests are validated. A corrupt record fails the job if
    ``strict``; otherwise it produces a row with only ``path``, ``offset`` and ``error``. An empty
    file has no records.

    An archive larger than ``split_bytes`` is split at frame boundaries into ranges that are
    streamed in parallel, so it can be any size; the output is the same. Unless the archive is on a
    mounted disk, splitting requires its Arrow ``filesystem``. Without one, Spark loads the whole
    file, which is limited to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    is_large = F.col("length") > split_bytes
    large_files = files.where(is_large).select("path")
    sample_path = large_files.agg(F.min("path")).first()[0]
    if sample_path and sample_path.startswith("file:"):
        filesystem = filesystem or LocalFileSystem()
    reader = _WarcReader(strict, max_record_bytes, split_bytes, filesystem)
    should_split = sample_path is not None and filesystem is not None
    unsplit_files = files.where(~is_large) if should_split else files
    records = unsplit_files.select("path", "content").mapInArrow(
        reader.read_files, schema
    )
    if should_split:
        ranges = large_files.mapInArrow(
            reader.split_files, "path string, start long, stop long"
        )
        ranges = ranges.repartition(get_shuffle_partitions(spark), "path", "start")
        records = records.union(ranges.mapInArrow(reader.read_ranges, schema))

    # Latin-1 decodes each byte to one character, so string positions equal byte positions.
    blank_line_pos = F.instr(F.decode("block", "ISO-8859-1"), "\r\n\r\n")
    is_http = F.try_element_at("fields", F.lit("content-type")).startswith(
        "application/http"
    )
    http_headers = F.decode(
        F.substring("block", 1, F.col("head_end") + 1), "ISO-8859-1"
    )
    payload = F.substr("block", F.coalesce(F.col("head_end") + 4, F.lit(1)))
    return (
        records.withColumn(
            "head_end", F.when(is_http, F.nullif(blank_line_pos, F.lit(0)))
        )
        .withColumns({"http_head": http_headers, "payload": payload})
        .select("path", "offset", "fields", "http_head", "payload", "error")
    )
