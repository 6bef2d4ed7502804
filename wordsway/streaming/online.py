"""Online logistic regression that trains on a stream without reprocessing earlier posts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordsway.execution import cached, collect_bounded, create_local_df
from wordsway.functions.metrics import log_loss
from wordsway.models.anchored import fit_anchored
from wordsway.models.logistic import LogisticModel
from wordsway.models.store import load_logistic, save_model
from wordsway.models.training import training_set
from wordsway.models.vocabulary import MAX_BROADCAST_TERMS, Vocabulary
from wordsway.operators.terms import (
    STATISTICS_SCHEMA,
    TextSettings,
    select_vocabulary,
    sum_statistics,
    term_statistics,
    tokenize,
)
from wordsway.sources import storage
from wordsway.sources.merge_table import MergeTable
from wordsway.streaming import sinks

_EVIDENCE_SCHEMA = "term_index int, evidence double"
_HISTORY_FIELDS = {
    "batch_id": "bigint",
    "posts": "bigint",
    "posts_seen": "bigint",
    "vocabulary_size": "int",
    "accuracy_before": "double",
    "log_loss_before": "double",
}


def _smoothed_log_odds(positive_count: int, total_count: int) -> float:
    return math.log((positive_count + 1) / (total_count - positive_count + 1))


def _shift_intercept(model: LogisticModel, shift: float) -> LogisticModel:
    return replace(model, intercept=model.intercept + shift)


@dataclass(frozen=True)
class _GaussianPrior:
    """A model and the accumulated precision (``evidence``) of each weight, intercept last."""

    model: LogisticModel
    evidence: np.ndarray
    posts_seen: int = 0
    positives_seen: int = 0


@dataclass(frozen=True)
class OnlineLogistic:
    """Updates a model with each batch of ``row_id, text, label`` and saves every version.

    Earlier batches are summarized as a Gaussian prior whose mean is the previous weights and whose
    precision is the accumulated loss curvature (a diagonal Laplace approximation). Frequent terms
    are therefore strongly regularized and new ones weakly. The vocabulary is selected from running
    term counts. Features are raw counts, since a changing IDF would invalidate the stored weights.
    """

    spark: SparkSession
    folder: str
    settings: TextSettings = TextSettings()
    prior_strength: float = 4.0
    tolerance: float = 1e-3

    def start(self, posts_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start training on a stream, resuming from the folder's checkpoint if there is one."""
        writer = posts_df.writeStream.foreachBatch(self.learn)
        return sinks.start(self.spark, writer, self.folder, interval)

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate the current model on a batch, then train on it. A replayed batch is ignored.

        Batches are buffered for the first fit until a term reaches the minimum document frequency.
        """
        last_summary = storage.read_state(self.spark, self.folder)
        if last_summary and last_summary["batch_id"] >= batch_id:
            return
        with cached(batch_df.select("row_id", "text", "label")) as posts_df:
            vocabulary = self._grow_vocabulary(posts_df, batch_id)
            buffer_path = f"{self.folder}/waiting"
            if not len(vocabulary):
                posts_df.write.parquet(f"{buffer_path}/{batch_id}", mode="overwrite")
                return
            if not last_summary and storage.exists(self.spark, buffer_path):
                reader = batch_df.sparkSession.read.schema(posts_df.schema)
                posts_df = posts_df.union(
                    reader.parquet(buffer_path, recursiveFileLookup=True)
                )
            prior = self._carry_over(last_summary, vocabulary)
            metrics = self._test(prior.model, posts_df)
            self._save(
                batch_id, self._update(prior, posts_df, metrics["positives"]), metrics
            )

    def model(self, batch_id: int | None = None) -> LogisticModel:
        """Load the model saved after ``batch_id``, or the latest model by default."""
        if batch_id is None:
            if not (last_summary := storage.read_state(self.spark, self.folder)):
                raise LookupError(f"No model has been saved in {self.folder} yet")
            batch_id = last_summary["batch_id"]
        return load_logistic(self.spark, self._version(batch_id))

    def saved_batches(self) -> list[int]:
        """Return the IDs of batches with a saved model, oldest first."""
        return sorted(summary["batch_id"] for summary in self._summaries())

    def history(self) -> DataFrame:
        """Return one row per saved version. ``_before`` columns hold pre-update batch metrics."""
        rows = [
            [summary[name] for name in _HISTORY_FIELDS] for summary in self._summaries()
        ]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _HISTORY_FIELDS.items()
        )
        return create_local_df(self.spark, rows, schema)

    def _version(self, batch_id: int) -> str:
        return f"{self.folder}/models/{batch_id:012d}"

    def _summaries(self) -> Iterator[dict]:
        """Read the summaries of all complete versions. Training needs only the latest."""
        paths = storage.matching_paths(
            self.spark, f"{self.folder}/models/*/_summary.json"
        )
        return filter(
            None, (storage.read_json_file(self.spark, path) for path in paths)
        )

    def _grow_vocabulary(self, posts_df: DataFrame, batch_id: int) -> Vocabulary:
        stats_table = MergeTable(
            self.spark, f"{self.folder}/terms", STATISTICS_SCHEMA, sum_statistics
        )
        tokenized_df = tokenize(posts_df, token_chars=self.settings.token_chars)
        stats_table.commit(batch_id, term_statistics(tokenized_df))
        terms_df = select_vocabulary(stats_table.read(), self.settings).withColumn(
            "idf", F.lit(1.0)
        )
        return Vocabulary.from_table(terms_df, self.settings)

    def _carry_over(self, summary: dict, vocabulary: Vocabulary) -> _GaussianPrior:
        """Build the prior from the last saved version, if any, aligned to the new vocabulary."""
        if not summary:
            initial_model = LogisticModel(vocabulary, np.zeros(len(vocabulary)), 0.0)
            return _GaussianPrior(initial_model, np.zeros(len(vocabulary) + 1))
        last_model = self.model(summary["batch_id"])
        path = f"{self._version(summary['batch_id'])}/evidence"
        precision_df = self.spark.read.schema(_EVIDENCE_SCHEMA).parquet(path)
        table = collect_bounded(
            precision_df, MAX_BROADCAST_TERMS, "The evidence"
        ).sort_by("term_index")
        coefficients = last_model.vocabulary.align(
            last_model.coefficients, vocabulary.tokens
        )
        precision = last_model.vocabulary.align(
            table["evidence"].to_numpy(), vocabulary.tokens
        )
        return _GaussianPrior(
            replace(last_model, vocabulary=vocabulary, coefficients=coefficients),
            np.append(precision, summary["intercept_evidence"]),
            summary["posts_seen"],
            summary["positives_seen"],
        )

    @staticmethod
    def _test(model: LogisticModel, posts_df: DataFrame) -> dict:
        label = F.col("label")
        metrics_df = model.score(posts_df).agg(
            F.count("*").alias("posts"),
            F.count_if(label == 1).alias("positives"),
            F.avg((F.col("prediction") == label).cast("int")).alias("accuracy_before"),
            F.avg(log_loss("label", "margin")).alias("log_loss_before"),
        )
        return metrics_df.first().asDict()

    def _update(
        self, prior: _GaussianPrior, posts_df: DataFrame, positive_count: int
    ) -> _GaussianPrior:
        """Fit with the intercept shifted to the batch's class balance, then to the overall balance.

        Labels often arrive in long runs of one class, which would otherwise bias the term weights.
        """
        with training_set(posts_df, prior.model.vocabulary) as training:
            batch_log_odds = _smoothed_log_odds(positive_count, training.posts)
            prior_log_odds = _smoothed_log_odds(prior.positives_seen, prior.posts_seen)
            initial_model = _shift_intercept(
                prior.model, batch_log_odds - prior_log_odds
            )
            penalties = (prior.evidence + self.prior_strength) / max(training.posts, 1)
            fit = fit_anchored(
                training, initial_model, penalties[:-1], penalties[-1], self.tolerance
            )
        posts_seen = prior.posts_seen + training.posts
        positives_seen = prior.positives_seen + positive_count
        model = _shift_intercept(
            fit.model, _smoothed_log_odds(positives_seen, posts_seen) - batch_log_odds
        )
        precision = prior.evidence + training.posts * fit.curvature
        return _GaussianPrior(model, precision, posts_seen, positives_seen)

    def _save(self, batch_id: int, posterior: _GaussianPrior, metrics: dict) -> None:
        """Save a model version. The summary is written last and marks the version as complete."""
        version_path = self._version(batch_id)
        vocabulary = posterior.model.vocabulary
        save_model(self.spark, posterior.model, version_path, overwrite=True)
        precision_df = vocabulary.table(self.spark, evidence=posterior.evidence[:-1])
        precision_df.coalesce(1).write.parquet(
            f"{version_path}/evidence", mode="overwrite"
        )
        summary = {
            **metrics,
            "batch_id": batch_id,
            "posts_seen": posterior.posts_seen,
            "positives_seen": posterior.positives_seen,
            "vocabulary_size": len(vocabulary),
            "intercept_evidence": float(posterior.evidence[-1]),
        }
        storage.write_json_file(self.spark, f"{version_path}/_summary.json", summary)
        storage.write_state(self.spark, self.folder, summary)
