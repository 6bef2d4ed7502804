"""Model deployment: a versioned logistic model registry and validated forest publishing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.functions.shapes import explode_records
from wordsway.models.forest import ForestModel
from wordsway.models.logistic import AnyLogisticModel
from wordsway.models.store import load_forest, load_logistic, save_model
from wordsway.sources import storage
from wordsway.sources.reports import read_report, write_report

_COMPARISON_SCHEMA = (
    "model_name string, heldout_rows bigint, correct bigint, only_correct bigint"
)


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry of logistic models with one active version.

    Versions are immutable and must load successfully before activation, so an interrupted
    operation always leaves a complete model active.
    """

    spark: SparkSession
    folder: str

    def add(self, version: str, model: AnyLogisticModel) -> None:
        """Save a model as a new version."""
        save_model(self.spark, model, f"{self.folder}/versions/{version}")

    def load(self, version: str | None = None) -> AnyLogisticModel:
        """Load a model version, defaulting to the active one."""
        return load_logistic(
            self.spark, f"{self.folder}/versions/{version or self.in_service()}"
        )

    def in_service(self) -> str:
        """Return the name of the active version."""
        if not (state := storage.read_state(self.spark, self.folder)):
            raise LookupError(f"No model is in service in {self.folder}")
        return state["in_service"]

    def put_into_service(self, version: str) -> None:
        """Activate a version, making it the default for :meth:`load`."""
        self.load(version)
        storage.write_state(self.spark, self.folder, {"in_service": version})

    def release_if_better(self, candidate: str, heldout: DataFrame) -> DataFrame:
        """Put ``candidate`` into service if it classifies more labelled posts rightly.

        The comparison is saved and returned: per ``model_name``, the ``heldout_rows``, those it got
        ``correct``, those that it alone did, and whether it is now ``in_service``.
        """
        active_version = self.in_service()
        scored = heldout.select("text", "label")
        correct_cols = {active_version: "serving_right", candidate: "candidate_right"}
        for version, col_name in correct_cols.items():
            is_correct = (F.col("prediction") == F.col("label")).alias(col_name)
            scored = (
                self.load(version).score(scored).select(*scored.columns, is_correct)
            )
        disagree = F.size(F.array_distinct(F.array(*correct_cols.values()))) > 1
        model_results = explode_records(
            {
                "model_name": version,
                "right": F.col(col_name),
                "alone": F.col(col_name) & disagree,
            }
            for version, col_name in correct_cols.items()
        )
        counts = (
            scored.select(model_results)
            .groupBy("model_name")
            .agg(
                F.count("*").alias("heldout_rows"),
                F.count_if("right").alias("correct"),
                F.count_if("alone").alias("only_correct"),
            )
        )
        versions = self.spark.range(1).select(
            explode_records({"model_name": version} for version in correct_cols)
        )
        path = f"{self.folder}/comparisons/{candidate}"
        write_report(versions.join(counts, "model_name", "left").fillna(0), path)

        report = read_report(self.spark, path, _COMPARISON_SCHEMA)
        correct_counts = dict(report.select("model_name", "correct").collect())
        if correct_counts[candidate] > correct_counts[active_version]:
            self.put_into_service(candidate)
        return report.withColumn("in_service", F.col("model_name") == self.in_service())


def publish_forest(forest: ForestModel, folder: str, posts: DataFrame) -> None:
    """Overwrite the saved forest, then verify the reloaded model scores ``posts`` identically."""
    save_model(posts.sparkSession, forest, folder, overwrite=True)
    expected = forest.score(posts).select("text", F.col("probability").alias("trained"))
    rescored = load_forest(posts.sparkSession, folder).score(expected)
    if mismatches := rescored.agg(
        F.count_if(F.col("probability") != F.col("trained"))
    ).first()[0]:
        raise RuntimeError(
            f"The forest in {folder} scores {mismatches} posts differently"
        )
