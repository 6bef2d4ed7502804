"""A fitted vocabulary that converts tokens to sparse TF-IDF vectors without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import collect_bounded
from wordsway.functions.shapes import vector_indices, vector_values
from wordsway.operators.terms import TextSettings, fit_vocabulary, tokenize

# Maximum number of terms to broadcast; this many take about 50 MB per executor.
MAX_BROADCAST_TERMS = 500_000


def scale_vectors(
    df: DataFrame, input_col: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``input_col`` times ``factors`` element-wise, keeping explicit zeros."""
    scaling = Vectors.dense(factors if len(factors) else [0.0])
    return ElementwiseProduct(
        scalingVec=scaling, inputCol=input_col, outputCol=output_col
    ).transform(df)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms in feature order, their IDF, and the settings that produced them."""

    tokens: Sequence[str]
    idf: np.ndarray
    settings: TextSettings = TextSettings()

    @classmethod
    def fit(
        cls, training: DataFrame, settings: TextSettings, text_col: str = "text"
    ) -> Vocabulary:
        """Fit a vocabulary on raw training text."""
        return cls.from_table(fit_vocabulary(training, settings, text_col), settings)

    @classmethod
    def from_table(
        cls, terms: DataFrame, settings: TextSettings = TextSettings()
    ) -> Vocabulary:
        """Collect a table of ``term_index, token, idf`` to the driver, after checking its size."""
        table = collect_bounded(
            terms.select("term_index", "token", "idf"),
            MAX_BROADCAST_TERMS,
            "The vocabulary",
        ).sort_by("term_index")
        return cls(table["token"].to_pylist(), table["idf"].to_numpy(), settings)

    def __len__(self) -> int:
        return len(self.tokens)

    def tokenize(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens``. Stop word removal is unnecessary because the vocabulary excludes them."""
        return tokenize(posts, text_col, self.settings.token_chars)

    def vectorize(self, tokenized: DataFrame) -> DataFrame:
        """Add sparse vectors ``tf`` (in-vocabulary term counts) and ``tfidf`` from ``tokens``."""
        return scale_vectors(
            self._counter.transform(tokenized), "tf", self.idf, "tfidf"
        )

    def tokens_at(self, indices: Column) -> Column:
        """Look up the tokens for an array of feature indices."""
        # Catalyst constant-folds this into a single array literal.
        tokens = F.from_json(F.lit(self._tokens_json), "array<string>")
        return F.transform(indices, lambda index: tokens[index])

    def feature_rows(self, vectorized: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode vectors to one row per term: ``keep_cols, token, term_index, tf, tfidf``."""
        entries = F.arrays_zip(
            self.tokens_at(vector_indices("tf")).alias("token"),
            vector_indices("tf").alias("term_index"),
            vector_values("tf").cast("array<int>").alias("tf"),
            vector_values("tfidf").alias("tfidf"),
        )
        return vectorized.select(*keep_cols, F.inline(entries))

    def table(self, spark: SparkSession, **extra_cols: np.ndarray) -> DataFrame:
        """Return a DataFrame of ``token, term_index, idf`` and any extra per-term columns."""
        columns = {
            "token": pa.array(self.tokens, pa.string()),
            "term_index": np.arange(len(self), dtype=np.int32),
            "idf": self.idf,
        }
        return spark.createDataFrame(pa.table({**columns, **extra_cols}))

    def align(self, values: np.ndarray, tokens: Sequence[str]) -> np.ndarray:
        """Reindex per-term ``values`` to match ``tokens``; out-of-vocabulary tokens get 0."""
        value_by_token = dict(zip(self.tokens, values, strict=True))
        return np.array(
            [value_by_token.get(token, 0.0) for token in tokens], dtype=float
        )

    @cached_property
    def _tokens_json(self) -> str:
        # Spark ML vectors need at least one dimension. The empty string never matches a token.
        return json.dumps(list(self.tokens) or [""])

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # Avoid CountVectorizerModel.from_vocabulary: its one JVM call per term adds up to seconds.
        jvm = SparkSession.active()._jvm
        tokens = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(
            self._tokens_json, jvm.java.lang.Class.forName("[Ljava.lang.String;")
        )
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(tokens)
        )
        return model.setInputCol("tokens").setOutputCol("tf")
