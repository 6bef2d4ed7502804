"""Reports of a model's top terms, and the chart series derived from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.operators.importance import (
    top_important_terms,
    top_negative_terms,
    top_positive_terms,
)
from wordsway.sources.reports import read_report, write_report


@dataclass(frozen=True)
class TermReport:
    """A ranked list of terms, saved under its ``name`` in a report folder."""

    name: str
    weight_col: str
    select: Callable[[DataFrame], DataFrame]
    chart_rows: int

    def write(self, weights_df: DataFrame, folder: str) -> None:
        """Rank each ``token`` by the weight column and write the top terms."""
        write_report(self.select(weights_df), f"{folder}/{self.name}")

    def read(
        self, spark: SparkSession, folder: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read the saved report as ``rank, token`` and the weight column."""
        schema = f"rank int, token string, {self.weight_col} double"
        return read_report(spark, f"{folder}/{self.name}", schema, missing_ok)

    def bars(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return ``rank, token, weight`` for the bar chart, or no rows if the report is missing."""
        top_df = self.read(spark, folder, missing_ok=True).filter(
            F.col("rank") <= self.chart_rows
        )
        return top_df.withColumnRenamed(self.weight_col, "weight")


POSITIVE_TERMS = TermReport(
    "lr_top_positive_terms", "coefficient", top_positive_terms, 20
)
NEGATIVE_TERMS = TermReport(
    "lr_top_negative_terms", "coefficient", top_negative_terms, 20
)
FOREST_TERMS = TermReport("rf_top_features", "importance", top_important_terms, 30)


def read_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``report, rank, token, weight`` for all term charts. Missing reports are skipped."""
    series_dfs = [
        report.bars(spark, folder).select(F.lit(report.name).alias("report"), "*")
        for report in (POSITIVE_TERMS, NEGATIVE_TERMS, FOREST_TERMS)
    ]
    return reduce(DataFrame.unionByName, series_dfs)
