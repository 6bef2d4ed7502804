"""A random forest on TF-IDF features: scoring and per-word attribution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordsway.models.tree_arrays import SparseFeatures, BatchSlicer
from wordsway.models.tree_layout import TreeLayout
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.terms import TextSettings

# Maximum number of nodes sent to each executor. 100 full trees of depth 10 have 204,700 nodes.
MAX_FOREST_NODES = 1_000_000

_NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "token": pa.string(),
        "threshold": pa.float64(),
        "neg_rows": pa.int64(),
        "pos_rows": pa.int64(),
    }
)


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A random forest stored as rows of ``tree_no, node_no, token, threshold, neg_rows, pos_rows``.

    The root is node 1. Node n routes to 2n if its token's TF-IDF is at most the threshold and
    otherwise to 2n + 1; a node without a token is a leaf. The probability of class 1 is the
    fraction of positive training rows in the leaf, averaged over all trees.
    """

    vocabulary: Vocabulary
    nodes: pd.DataFrame

    @property
    def settings(self) -> TextSettings:
        """The model's text preprocessing settings."""
        return self.vocabulary.settings

    def score(self, posts: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens, probability, prediction`` to rows of raw text, without a shuffle."""
        return self.score_tokens(self.vocabulary.tokenize(posts, text_col))

    def score_tokens(self, tokenized: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to rows with ``tokens``."""
        router = self._layout.router()
        slicer = BatchSlicer(len(router.roots), np.ones(self._layout.width))

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            slices = slicer.cut([pa.record_batch({"vector": vectors})])
            chunks = [
                router.probability(router.leaves(features)) for _, features in slices
            ]
            return pa.chunked_array(chunks, pa.float64()).combine_chunks()

        return (
            self._tested_terms.vectorize(tokenized)
            .withColumn("probability", predict_probability(F.unwrap_udt("tfidf")))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
            .drop("tf", "tfidf")
        )

    def path_credits(
        self, posts: DataFrame, *keep_cols: str, text_col: str = "text"
    ) -> DataFrame:
        """Return one row per post and distinct token in it that the forest uses in any split.

        Each row has ``keep_cols``, ``token``, ``tests`` (the number of splits on the token along
        the post's decision paths) and ``path_credit`` (the probability change from those splits).
        """
        explain_fn = self._layout.router().path_credits
        ddl = "tests int, path_credit double"
        return self._per_term(
            posts, keep_cols, text_col, self._layout.slicer(), explain_fn, ddl
        )

    def removals(
        self, posts: DataFrame, *keep_cols: str, text_col: str = "text"
    ) -> DataFrame:
        """Score each post with (``probability``) and without (``probability_without``) each token.

        Covers the same (post, token) pairs as :meth:`path_credits`.
        """
        router = self._layout.router()
        ddl = "probability double, probability_without double"
        slicer = self._layout.slicer(cells_per_term=len(router.roots))
        return self._per_term(posts, keep_cols, text_col, slicer, router.removals, ddl)

    def shapley_values(
        self, posts: DataFrame, *keep_cols: str, text_col: str = "text"
    ) -> DataFrame:
        """Compute each token's exact ``shapley_value``, using empty text as the baseline.

        Covers the same (post, token) pairs as :meth:`path_credits`.
        """
        explain_fn = self._layout.router().shapley_values
        ddl = "shapley_value double"
        return self._per_term(
            posts, keep_cols, text_col, self._layout.slicer(), explain_fn, ddl
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a Spark DataFrame."""
        table = pa.Table.from_pandas(
            self.nodes, _NODE_ARROW_SCHEMA, preserve_index=False
        )
        return spark.createDataFrame(table)

    def _per_term(
        self,
        posts: DataFrame,
        keep_cols: tuple[str, ...],
        text_col: str,
        slicer: BatchSlicer,
        explain_fn: Callable[[SparseFeatures], dict],
        ddl: str,
    ) -> DataFrame:
        tokens = pa.array(self._tested_terms.tokens, pa.string())

        def explain_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, features in slicer.cut(batches):
                passthrough = {
                    name: batch[name].take(features.post) for name in keep_cols
                }
                token_column = {"token": tokens.take(features.term)}
                yield pa.record_batch(passthrough | token_column | explain_fn(features))

        vectors = self._tested_terms.vectorize(
            self.vocabulary.tokenize(posts, text_col)
        )
        attribution_schema = StructType.fromDDL(f"token string, {ddl}")
        return vectors.select(
            *keep_cols, F.unwrap_udt("tfidf").alias("vector")
        ).mapInArrow(
            explain_batches,
            StructType([*posts.select(*keep_cols).schema, *attribution_schema]),
        )

    @cached_property
    def _tested_terms(self) -> Vocabulary:
        """The terms used in splits. Only these are vectorized and sent to Python workers."""
        tokens = sorted(self.nodes["token"].dropna().unique())
        idf = self.vocabulary.align(self.vocabulary.idf, tokens)
        return Vocabulary(tokens, idf, self.vocabulary.settings)

    @cached_property
    def _layout(self) -> TreeLayout:
        term_indices = pd.Index(self._tested_terms.tokens).get_indexer(
            self.nodes["token"]
        )
        return TreeLayout(self.nodes.assign(term=term_indices), len(self._tested_terms))
