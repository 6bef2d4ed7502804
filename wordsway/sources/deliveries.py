"""CSV files stored as rows: ``file_id, text_encoding, quote_escape, file_bytes``.

They can be parsed directly from the DataFrame without writing to disk, or written to a landing
folder for jobs that monitor one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.execution import spread
from wordsway.sources import storage
from wordsway.sources.csv_files import (
    BACKSLASH,
    DOUBLED,
    LATIN_1,
    NARROW_FIELDS,
    NARROW_SUFFIX,
    RECORD_FIELDS,
    UTF_8,
)

# Field regex for each escape style: an optional quoted part, then anything up to the next comma
# or line feed. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERNS = {
    BACKSLASH: r'(?:"(?:[^"\\]++|\\(?s:.))*+")?+[^,\n]*+',
    DOUBLED: r'(?:"[^"]*+")*+[^,\n]*+',
}
# Matches an escaped character inside a quoted field.
_ESCAPE_PATTERNS = {BACKSLASH: r'\\(["\\])', DOUBLED: '"(")'}
_BYTE_ORDER_MARK = "\ufeff".encode()
_LARGE_FILE_BYTES = 16 * 1024**2


def _switch_on_escape_style(expr_fn: Callable[[str], Column]) -> Column:
    return F.when(F.col("quote_escape") == DOUBLED, expr_fn(DOUBLED)).otherwise(
        expr_fn(BACKSLASH)
    )


def _decode_file_content() -> Column:
    content = F.col("file_bytes")
    has_bom = F.substring(content, 1, len(_BYTE_ORDER_MARK)) == F.lit(_BYTE_ORDER_MARK)
    utf8_bytes = F.substr(
        content, F.when(has_bom, len(_BYTE_ORDER_MARK) + 1).otherwise(1)
    )
    return F.when(
        F.col("text_encoding") == LATIN_1, F.decode(content, LATIN_1)
    ).otherwise(F.make_valid_utf8(utf8_bytes.cast("string")))


def _split_records(style: str) -> Column:
    field = _FIELD_PATTERNS[style]
    return F.regexp_extract_all(
        _decode_file_content(), F.lit(rf"(?=[^\n]){field}(?:,{field})*+"), 0
    )


def extract_raw_records(deliveries: DataFrame) -> DataFrame:
    """Split each file on unquoted line feeds into ``file_id, quote_escape, position, record``.

    Empty lines and a leading byte-order mark are skipped, and invalid UTF-8 bytes are replaced
    with U+FFFD. An empty file produces one row with a null position and record. Only records from
    large files are repartitioned, so that they can be parsed in parallel.
    """

    def explode_records(files: DataFrame) -> DataFrame:
        records = F.posexplode_outer(_switch_on_escape_style(_split_records)).alias(
            "position", "record"
        )
        return files.select("file_id", "quote_escape", records)

    is_large = F.coalesce(F.length("file_bytes"), F.lit(0)) > _LARGE_FILE_BYTES
    large_df = explode_records(deliveries.filter(is_large)).repartition(
        "file_id", "position"
    )
    return explode_records(spread(deliveries, "file_id").filter(~is_large)).unionByName(
        large_df
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add each raw record's six positional fields and ``width`` (field count, including empties).

    Fields are parsed with the same regexes used to split records. Spark's ``from_csv`` would treat
    U+FFFF as a line ending and fail on very wide records.
    """

    def split_fields(style: str) -> Column:
        terminated = F.concat("record", F.lit(","))
        return F.regexp_extract_all(
            terminated, F.lit(f"({_FIELD_PATTERNS[style]}),"), 1
        )

    def parse_field(field: Column) -> Column:
        trimmed = F.rtrim(field, F.lit(" \t\r"))
        unquoted = F.substring(trimmed, 2, F.length(trimmed) - 2)
        unescaped = _switch_on_escape_style(
            lambda style: F.regexp_replace(unquoted, _ESCAPE_PATTERNS[style], "$1")
        )
        is_quoted = field.startswith('"') & trimmed.endswith('"')
        return F.when(~is_quoted & (field != ""), field).when(
            F.length(trimmed) > 2, unescaped
        )

    # Wrap in explode so downstream filters don't re-split the record for every field reference.
    parts = F.explode(F.array(_switch_on_escape_style(split_fields)))
    field_cols = {
        name: parse_field(F.get("parts", i)) for i, name in enumerate(RECORD_FIELDS)
    }
    with_parts = records.withColumn("parts", parts)
    return with_parts.withColumns({"width": F.size("parts"), **field_cols}).drop(
        "parts"
    )


def parse_deliveries(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record: ``file_id``, the raw record's ``extra_cols`` and six fields."""
    records = extract_raw_records(deliveries).filter(F.col("record").isNotNull())
    return with_fields(records).select("file_id", *extra_cols, *RECORD_FIELDS)


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write each delivery to a landing folder as a separate CSV file, from the executors."""
    encoding = F.when(F.col("text_encoding") == LATIN_1, LATIN_1).otherwise(UTF_8)
    content = F.col("file_bytes").cast("string")
    comma_count = F.octet_length(content) - F.octet_length(
        F.replace(content, F.lit(","))
    )
    suffix = F.when(comma_count < NARROW_FIELDS, NARROW_SUFFIX).otherwise("")
    files = deliveries.select(
        F.concat(encoding, suffix).alias("text_encoding"),
        _switch_on_escape_style(F.lit).alias("quote_escape"),
        "file_id",
        "file_bytes",
    )
    local_path = storage.mounted_path(deliveries.sparkSession, folder)
    if local_path is None:
        _write_via_hadoop(files, folder)
    else:
        _write_to_mounted_disk(files, local_path)


def _write_via_hadoop(files: DataFrame, folder: str) -> None:
    """Write files with Spark's text writer, which preserves the bytes but appends a line feed."""
    writer = files.withColumn("file_bytes", F.col("file_bytes").cast("string")).write
    writer.mode("append").partitionBy("text_encoding", "quote_escape", "file_id").text(
        folder
    )


def _write_to_mounted_disk(files: DataFrame, folder: str) -> None:
    """Write files directly to a mounted file system, bypassing Hadoop.

    Without its native library, Hadoop spawns several processes for each local file it creates.
    Each file is written to a hidden temporary path and atomically renamed, so readers never see
    partial files and task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for encoding, style, file_id, content in zip(*batch.columns, strict=True):
                dialect_folder = Path(
                    folder, f"text_encoding={encoding}", f"quote_escape={style}"
                )
                dialect_folder.mkdir(parents=True, exist_ok=True)
                temp_path = dialect_folder / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(content.as_buffer())
                temp_path.replace(dialect_folder / f"file_id={file_id}.csv")
        yield from ()

    files.mapInArrow(write_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
