"""Logistic regression on TF-IDF features: training, scoring and per-word attribution."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.functions.contributions import (
    predicted_class,
    build_ranked_terms,
    sigmoid,
    total,
)
from wordsway.functions.sampling import bootstrap_count
from wordsway.functions.shapes import vector_indices, vector_values
from wordsway.models.training import NotConvergedError, TrainingSet
from wordsway.models.vocabulary import Vocabulary, scale_vectors
from wordsway.operators.terms import TextSettings, tokenize

# Each task sends a full gradient per iteration, regardless of its row count. Target two tasks
# per core to limit that overhead, keeping the partition size within these bounds.
_MIN_FEATURES_PER_TASK = 1_000_000
_MAX_FEATURES_PER_TASK = 8_000_000


def _with_decision(posts: DataFrame) -> DataFrame:
    margin = F.col("margin")
    prediction_cols = {
        "probability": sigmoid(margin),
        "prediction": predicted_class(margin),
    }
    return posts.withColumns(prediction_cols)


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A logistic model with one coefficient per term. Scoring needs no shuffle or Python UDF.

    ``loss_history`` is the training objective before each iteration and after the last.
    """

    vocabulary: Vocabulary
    coefficients: np.ndarray
    intercept: float
    loss_history: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if len(self.coefficients) != len(self.vocabulary):
            raise ValueError(
                f"{len(self.coefficients)} coefficients don't fit {len(self.vocabulary)} terms"
            )

    @property
    def settings(self) -> TextSettings:
        """The model's text preprocessing settings."""
        return self.vocabulary.settings

    def score(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens`` and the columns of :meth:`score_tokens` to rows of raw text."""
        return self.score_tokens(self.vocabulary.tokenize(posts, text_col))

    def score_tokens(self, tokenized: DataFrame) -> DataFrame:
        """Add ``known_tokens, terms, margin, probability, prediction`` to rows with ``tokens``.

        :mod:`wordsway.functions.contributions` describes ``terms``. Catalyst prunes unused
        columns, so explanations are only computed when needed.
        """
        vectors = self.vocabulary.vectorize(tokenized)
        scored = self._weigh(
            vectors, "tfidf", vector_indices("tf"), vector_values("tf")
        )
        return scored.drop("tf", "tfidf")

    def score_vectors(self, df: DataFrame, vector_col: str = "tfidf") -> DataFrame:
        """Score stored TF-IDF vectors like :meth:`score_tokens`, but without term counts.

        For dense vectors, only nonzero entries count as terms. Null vectors get no terms and null
        scores. A vector whose size differs from the vocabulary size fails the job.
        """
        vector = F.col(vector_col)
        width = len(self.vocabulary)
        is_sparse = vector_indices(vector).isNotNull()
        zeros = array_to_vector(F.array_repeat(F.lit(0.0), width))
        scored = self._weigh(
            df.withColumn("_vector", F.coalesce(vector, zeros)),
            "_vector",
            F.coalesce(vector_indices(vector), F.sequence(F.lit(0), F.lit(width - 1))),
            counts=F.array(),
        ).withColumn(
            "terms", F.filter("terms", lambda term: is_sparse | (term.tfidf != 0))
        )
        score_cols = {
            name: F.when(vector.isNotNull(), F.col(name))
            for name in ("margin", "probability", "prediction")
        }
        return scored.withColumns({"known_tokens": F.size("terms"), **score_cols}).drop(
            "_vector"
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of ``token, term_index, idf, coefficient``."""
        return self.vocabulary.table(spark, coefficient=self.coefficients)

    def _weigh(
        self, df: DataFrame, vector_col: str, indices: Column, counts: Column
    ) -> DataFrame:
        contributions = vector_values("_weighted")
        tokens = self.vocabulary.tokens_at(indices)
        score_cols = {
            "known_tokens": F.size(indices),
            "terms": build_ranked_terms(
                indices, tokens, counts, vector_values(vector_col), contributions
            ),
            "margin": total(contributions, self.intercept),
        }
        weighted = scale_vectors(df, vector_col, self.coefficients, "_weighted")
        return _with_decision(weighted.withColumns(score_cols).drop("_weighted"))


@dataclass(frozen=True)
class JoinedLogisticModel:
    """A logistic model that is too large to broadcast and scores by joining to its term table.

    Adds the same columns as :class:`LogisticModel`, for batch DataFrames only. Scores are computed
    per distinct token list and joined back on its hash, so rows need no unique key. The join key
    is salted to reduce skew: each term is replicated ``salts`` times, spreading posts that contain
    a very common word across that many tasks.
    """

    terms: DataFrame
    intercept: float
    settings: TextSettings = TextSettings()
    salts: int = 32

    def score(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """See :meth:`LogisticModel.score`."""
        return self.score_tokens(tokenize(posts, text_col, self.settings.token_chars))

    def score_tokens(self, tokenized: DataFrame) -> DataFrame:
        """See :meth:`LogisticModel.score_tokens`."""
        if tokenized.isStreaming:
            raise ValueError(
                "A model this large can score a stream only inside foreachBatch"
            )
        hashed = tokenized.withColumn(
            "_digest", F.unhex(F.sha2(F.to_json("tokens"), 256))
        )
        salted_terms = self.terms.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1)))
        )
        tfidf = F.col("count") * F.col("idf")
        term_struct = F.struct(
            "term_index",
            "token",
            "count",
            tfidf.alias("tfidf"),
            (tfidf * F.col("coefficient")).alias("contribution"),
        )
        matched_terms = (
            hashed.select("_digest", "tokens")
            .distinct()
            .select("_digest", F.explode_outer("tokens").alias("token"))
            .groupBy("_digest", "token")
            .count()
            .withColumn("salt", F.pmod(F.hash("_digest"), self.salts))
            .join(salted_terms, ["token", "salt"])
            .groupBy("_digest")
            .agg(F.collect_list(term_struct).alias("_known"))
            # Duplicate texts skew the next join. AQE only splits skewed partitions when both
            # sides of the join read directly from a shuffle.
            .hint("rebalance")
        )
        sorted_terms = F.sort_array(F.coalesce("_known", F.array()))
        fields = ("term_index", "token", "count", "tfidf", "contribution")
        score_cols = {
            "known_tokens": F.size(sorted_terms),
            "terms": build_ranked_terms(*[sorted_terms[name] for name in fields]),
            "margin": total(sorted_terms["contribution"], self.intercept),
        }
        scored = hashed.join(matched_terms, "_digest", "left").withColumns(score_cols)
        return _with_decision(scored.drop("_digest", "_known"))

    def term_table(self, spark: SparkSession) -> DataFrame:
        """See :meth:`LogisticModel.term_table`."""
        return self.terms.select("token", "term_index", "idf", "coefficient")


AnyLogisticModel = LogisticModel | JoinedLogisticModel


def with_total_contribution(
    counts: DataFrame, model: AnyLogisticModel, on: str = "token"
) -> DataFrame:
    """Add ``total_contribution`` to rows of ``token`` and ``tf`` aggregated over a set of posts.

    With ``on="term_index"``, the term index is the join key and ``token`` is also added.

    A single multiplication gives equal totals for equal counts. A floating-point sum would depend
    on how occurrences are distributed across posts and tasks, so rounding error would break ties.
    """
    weights = model.term_table(counts.sparkSession)
    if on == "token":
        weights = weights.drop("term_index")
    if isinstance(model, LogisticModel):
        weights = F.broadcast(weights)
    contribution = F.col("tf") * F.col("idf") * F.col("coefficient")
    weighted = counts.join(weights, on, "left").withColumn(
        "total_contribution", contribution
    )
    return weighted.drop("tf", "idf", "coefficient")


@dataclass(frozen=True)
class LogisticTrainer:
    """Fits coefficients ``w`` to minimise ``mean log loss + l1 * sum(|w|) + l2/2 * sum(w^2)``.

    Penalties apply to the coefficients of the unscaled features and never to the intercept.
    Setting ``resample_seed`` trains on a bootstrap sample of the posts. ``options`` are passed to
    Spark ML's ``LogisticRegression``, which runs the optimisation; the decision threshold stays
    at 0.5. With ``must_converge``, reaching ``max_iterations`` raises ``NotConvergedError``.
    """

    max_iterations: int = 50
    l1: float = 0.0
    l2: float = 0.0
    tolerance: float = 1e-6
    resample_seed: int | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    name: str = "Logistic Regression"
    must_converge: bool = False

    def fit(self, training: TrainingSet) -> LogisticModel:
        """Train on prepared features."""
        penalty = self.l1 + self.l2
        estimator = LogisticRegression(
            featuresCol="tfidf",
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=penalty,
            elasticNetParam=self.l1 / penalty if penalty else 0.0,
            standardization=False,
        ).setParams(**self.options)
        num_cores = training.rows.sparkSession.sparkContext.defaultParallelism
        task_size = math.ceil(training.stored_features / (2 * num_cores))
        df = training.in_tasks_of(
            min(max(task_size, _MIN_FEATURES_PER_TASK), _MAX_FEATURES_PER_TASK)
        )
        if self.resample_seed is not None:
            df = df.withColumn(
                "copies", bootstrap_count("key_hash", self.resample_seed)
            )
            df = df.filter(F.col("copies") > 0)
            estimator.setWeightCol("copies")
        fitted = estimator.fit(df)
        if self.must_converge and fitted.summary.totalIterations >= self.max_iterations:
            raise NotConvergedError(
                f"No minimum was reached in {self.max_iterations} iterations"
            )
        return LogisticModel(
            training.vocabulary,
            fitted.coefficients.toArray(),
            fitted.intercept,
            tuple(fitted.summary.objectiveHistory),
        )
