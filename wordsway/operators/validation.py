"""Validation of delivered CSV files against the six-field schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.operators.corpus import NEGATIVE, NEUTRAL, POSITIVE
from wordsway.sources.csv_files import RECORD_FIELDS
from wordsway.sources.deliveries import extract_raw_records, with_fields
from wordsway.sources.tables import write_table

REJECTION_REASONS = ("short", "long", "bad_target", "empty_text")


def validate_records(deliveries: DataFrame) -> DataFrame:
    """Return ``file_id, record_no, record, reason`` per record, with a null reason if valid.

    An empty file produces one row in which every column except ``file_id`` is null.
    """
    records = with_fields(extract_raw_records(deliveries))
    target = F.coalesce("target", F.lit(""))
    reason = (
        F.when(F.col("record").isNull(), None)
        .when(F.col("width") < len(RECORD_FIELDS), "short")
        .when(F.col("width") > len(RECORD_FIELDS), "long")
        .when(~target.isin(NEGATIVE, NEUTRAL, POSITIVE), "bad_target")
        .when(F.col("text").isNull(), "empty_text")
    )
    return records.select(
        "file_id",
        (F.col("position") + 1).alias("record_no"),
        "record",
        reason.alias("reason"),
    )


def validate_deliveries(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Set faulty records aside in ``<folder>/quarantined=true`` and count each file's records.

    Valid records leave only a tally mark in the sibling folder, which Parquet compresses to
    almost nothing. The counts are read from there, so the files are parsed once.
    """
    is_invalid = F.col("reason").isNotNull()
    validation_results = validate_records(deliveries).select(
        "file_id",
        "reason",
        F.when(is_invalid, F.col("record_no")).alias("record_no"),
        F.when(is_invalid, F.col("record")).alias("record"),
        F.col("record").isNotNull().alias("is_record"),
        is_invalid.alias("quarantined"),
    )
    return (
        write_table(validation_results, output_dir, partition_by="quarantined")
        .groupBy("file_id")
        .agg(
            F.count_if("is_record").alias("records"),
            *[
                F.count_if(F.col("reason") == name).alias(f"{name}_records")
                for name in REJECTION_REASONS
            ],
            F.count_if(F.col("is_record") & ~is_invalid).alias("valid_records"),
        )
    )
