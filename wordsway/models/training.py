"""Training features that are built once and shared by any number of classifiers."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.execution import cached
from wordsway.functions.shapes import vector_indices
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.terms import TextSettings


class NotConvergedError(RuntimeError):
    """Raised when an optimizer reaches its iteration limit without converging."""


@dataclass(frozen=True)
class TrainingSet:
    """Cached ``rows`` of ``key_hash, label, tfidf``, with size statistics and build time.

    ``key_hash`` seeds per-row random sampling, so results stay deterministic when a partition
    is recomputed after executor loss.
    """

    vocabulary: Vocabulary
    rows: DataFrame
    posts: int
    stored_features: int
    seconds: float

    def in_tasks_of(self, features: int) -> DataFrame:
        """Coalesce the rows to about ``features`` stored feature values per partition.

        This keeps task startup overhead from dominating an iterative fit. It never shuffles,
        and it leaves the partitioning of a large corpus unchanged.
        """
        return self.rows.coalesce(max(1, math.ceil(self.stored_features / features)))


class Classifier(Protocol):
    """A fitted model, including its text preprocessing."""

    def score(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """Score raw text, adding at least ``probability`` (of class 1) and ``prediction``."""


Model = TypeVar("Model", bound=Classifier, covariant=True)


class Trainer(Protocol[Model]):
    """A training algorithm and its hyperparameters."""

    name: str

    def fit(self, training: TrainingSet) -> Model:
        """Train on prepared features."""


@contextmanager
def training_set(
    corpus: DataFrame,
    features: TextSettings | Vocabulary,
    key: str = "row_id",
    text_col: str = "text",
) -> Iterator[TrainingSet]:
    """Vectorize labelled rows and cache them for the duration of the ``with`` block.

    ``features`` is either a fitted vocabulary or the settings used to fit one on ``corpus``.
    """
    start_time = time.perf_counter()
    is_fitted = isinstance(features, Vocabulary)
    vocabulary = features if is_fitted else Vocabulary.fit(corpus, features, text_col)
    fit_seconds = time.perf_counter() - start_time
    texts = corpus.select(F.xxhash64(key).alias("key_hash"), "label", text_col)
    with tokenized_training_set(
        vocabulary.tokenize(texts, text_col), vocabulary
    ) as training:
        yield replace(training, seconds=fit_seconds + training.seconds)


@contextmanager
def tokenized_training_set(
    posts: DataFrame, vocabulary: Vocabulary
) -> Iterator[TrainingSet]:
    """Like :func:`training_set`, for rows of ``key_hash, label, tokens``."""
    start_time = time.perf_counter()
    if not len(vocabulary):
        raise ValueError(
            "The vocabulary is empty: no term occurs in enough training posts"
        )
    with cached(
        vocabulary.vectorize(posts).select("key_hash", "label", "tfidf")
    ) as rows:
        count, nnz = rows.agg(
            F.count("*"), F.sum(F.size(vector_indices("tfidf")))
        ).first()
        yield TrainingSet(
            vocabulary, rows, count, nnz or 0, time.perf_counter() - start_time
        )


def fit_text_classifier(
    corpus: DataFrame,
    trainer: Trainer[Model],
    settings: TextSettings = TextSettings(),
    key: str = "row_id",
    text_col: str = "text",
) -> Model:
    """Fit the vocabulary, IDF and classifier on labelled rows. The result scores raw text."""
    with training_set(corpus, settings, key, text_col) as training:
        return trainer.fit(training)
