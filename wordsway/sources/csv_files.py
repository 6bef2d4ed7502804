"""Readers for labelled posts in headerless six-column CSV files.

Encoding and quote escaping vary by sender. A *landing folder* stores each file as
``text_encoding=<e>/quote_escape=<q>/file_id=<n>.csv``, or in a ``file_id=<n>`` folder, so that
each CSV dialect can be read with the right options. Files with fewer than ``NARROW_FIELDS``
commas may be stored under ``text_encoding=<e>.narrow``, where smaller parser buffers make them
much cheaper to open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.sources import storage

# Record fields in column order. All are read as strings.
RECORD_FIELDS = ("target", "tweet_id", "tweet_date", "flag", "user_name", "text")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
BACKSLASH, DOUBLED = "backslash", "doubled"
ESCAPE_CHARS = {BACKSLASH: "\\", DOUBLED: '"'}

# Spark's CSV reader fails on records with more fields than maxColumns (default 20,480).
MAX_FIELDS = 2**20
# The reader allocates buffers for maxColumns fields per file: 10 MB at MAX_FIELDS, which costs
# far more than parsing a small file. Files with few commas can safely use a lower limit.
NARROW_FIELDS = 2**15
NARROW_SUFFIX = ".narrow"
_PARSER_LIMITS_BY_SUFFIX = {
    "": {},
    NARROW_SUFFIX: {"maxColumns": NARROW_FIELDS, "inputBufferSize": 2**16},
}
_DIALECT_PREFIX = "text_encoding="
# By default, a stream ignores files more than a week older than the newest file it has seen.
_FILE_DISCOVERY_OPTIONS = {"maxFileAge": "365000d", "recursiveFileLookup": True}
_BASE_CSV_OPTIONS = {"multiLine": True, "maxColumns": MAX_FIELDS}


def read_labelled_csv(
    spark: SparkSession, path: str | list[str], **options
) -> DataFrame:
    """Read CSV files of one dialect: UTF-8 with backslash escapes unless set in ``options``.

    Empty and missing fields are null and extra fields are dropped. Quoted fields may span lines,
    so files are not splittable across tasks; pass ``multiLine=False`` for large files that are
    known to have one record per line.
    """
    return (
        spark.read.schema(RECORD_SCHEMA)
        .options(**_BASE_CSV_OPTIONS | options)
        .csv(path)
    )


def _dialect_folders(folder: str) -> Iterator[tuple[str, dict[str, str | int]]]:
    for suffix, encoding, style in product(
        _PARSER_LIMITS_BY_SUFFIX, (UTF_8, LATIN_1), ESCAPE_CHARS
    ):
        options = {"lineSep": "\n", "encoding": encoding, "escape": ESCAPE_CHARS[style]}
        path = f"{folder}/{_DIALECT_PREFIX}{encoding}{suffix}/quote_escape={style}"
        yield path, options | _PARSER_LIMITS_BY_SUFFIX[suffix]


def _non_dialect_glob(folder: str) -> str:
    """Build a glob matching everything in a folder except dialect folders and hidden entries."""
    prefix = _DIALECT_PREFIX
    alternatives = (
        f"{prefix[:i]}[!{prefix[i]}]*,{prefix[:i]}" for i in range(1, len(prefix))
    )
    return f"{folder}/{{[!{prefix[0]}_.]*,{','.join(alternatives)}}}"


def read_csv_folder(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Read a landing folder, a folder of plain CSV files or a single file.

    ``options`` apply only to files outside the dialect folders.
    """
    dfs = [
        read_labelled_csv(spark, path, recursiveFileLookup=True, **dialect)
        for path, dialect in _dialect_folders(folder)
        if storage.exists(spark, path)
    ]
    if not dfs:
        return read_labelled_csv(spark, folder, **options)
    if non_dialect_paths := storage.matching_paths(spark, _non_dialect_glob(folder)):
        dfs.append(read_labelled_csv(spark, non_dialect_paths, **options))
    return reduce(DataFrame.unionByName, dfs)


def stream_csv_folder(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream records from a landing folder, extracting ``file_id`` from each file's path.

    Files are read regardless of age, and those outside the dialect folders have no ``file_id``.
    ``options``, such as ``maxFilesPerTrigger``, are passed to Spark's file source.
    """
    file_id = F.regexp_extract("_metadata.file_path", r".*/file_id=(-?\d+)", 1)
    # Use globs because they may match nothing yet, whereas a literal path must already exist.
    patterns = [(f"{path}*", dialect) for path, dialect in _dialect_folders(folder)]
    streams = [
        spark.readStream.schema(RECORD_SCHEMA)
        .options(**_BASE_CSV_OPTIONS | _FILE_DISCOVERY_OPTIONS | options | dialect)
        .csv(pattern)
        .select(file_id.try_cast("bigint").alias("file_id"), *RECORD_FIELDS)
        for pattern, dialect in [*patterns, (_non_dialect_glob(folder), {})]
    ]
    return reduce(DataFrame.unionByName, streams)
