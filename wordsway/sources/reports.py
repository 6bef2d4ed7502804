"""Read and write CSV reports and JSON Lines explanations for users and downstream tools.

As usual in Spark, each path refers to a folder of part files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordsway.execution import create_local_df
from wordsway.sources import storage

log = logging.getLogger(__name__)

# RFC 4180 quoting with a header row. Whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as a single CSV file with a header, overwriting existing output.

    Only the final rows are shuffled to one partition. They are sorted by all columns from left
    to right, so the output is deterministic.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(*report.columns)
    sorted_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report(
    spark: SparkSession, path: str, schema: str, missing_ok: bool = False
) -> DataFrame:
    """Read a CSV report, preserving tokens such as ``null`` and ``007`` as strings.

    A missing report raises an error, or with ``missing_ok`` logs a warning and returns no rows.
    """
    if not storage.exists(spark, path):
        if not missing_ok:
            raise FileNotFoundError(f"No report at {path}")
        log.warning("Skipping the missing report %s", path)
        return create_local_df(spark, [], schema)
    # Unquoted empty fields are always null. A custom nullValue preserves "" as an empty string.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue="\0", enforceSchema=False)
        .csv(path, mode="FAILFAST")
    )


def write_explanations(
    explanations: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write nested rows as JSON Lines, overwriting existing output.

    Use ``single_file`` only for samples, because a single task writes every row.
    """
    df = explanations.repartition(1) if single_file else explanations
    df.write.mode("overwrite").json(path)


def read_explanations(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read exported explanations. Requires a schema, as empty arrays' types can't be inferred."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
