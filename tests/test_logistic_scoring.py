"""Tests for logistic model scoring, explanations and persistence."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, rows_of
from wordsway.execution import RowLimitExceededError, collect_bounded, create_local_df
from wordsway.models.logistic import JoinedLogisticModel, LogisticModel
from wordsway.models.store import load_logistic, save_model
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators import diagnostics
from wordsway.operators.explanations import explain_predictions, with_flip_terms
from wordsway.operators.terms import TextSettings
from wordsway.plans import inputs

TOKENS = [f"t{number:02d}" for number in range(13)]
WEIGHTS = [6, 5, 4, 3, 2.5, 2, 1.5, 1.25, -1.25, 1, -0.5, -0.25, 0]


@pytest.fixture(scope="module")
def model(spark):
    return LogisticModel(
        Vocabulary(TOKENS, np.ones(13)), np.array(WEIGHTS, float), -0.5
    )


def explain(spark, model, text):
    scored_df = model.score(create_local_df(spark, [(text,)], "text string"))
    return with_flip_terms(explain_predictions(scored_df)).first()


def test_top_ten_limit_applies_before_splitting_by_sign(spark, model):
    row = explain(spark, model, " ".join(reversed(TOKENS[:12])))
    assert [pair.token for pair in row.explanations] == TOKENS[:10]
    assert (row.top_pos_tokens, row.top_neg_tokens, row.margin) == (
        TOKENS[:5],
        ["t08"],
        23.75,
    )


def test_ties_keep_vocabulary_order_and_top_tokens_exclude_zeros(spark, model):
    row = explain(spark, model, "t12 t12 t12 t10 t10 t09")
    assert [tuple(pair) for pair in row.explanations] == [
        ("t09", 1),
        ("t10", -1),
        ("t12", 0),
    ]
    assert (row.top_pos_tokens, row.top_neg_tokens) == (["t09"], ["t10"])


@pytest.mark.parametrize("text", [None, "", "unknown words"])
def test_margin_equals_intercept_without_known_tokens(spark, model, text):
    row = explain(spark, model, text)
    assert (row.margin, row.prediction, row.explanations, row.top_pos_tokens) == (
        -0.5,
        0,
        [],
        [],
    )
    assert (row.flip_tokens, row.flipped_margin) == ([], None)


def test_zero_margin_predicts_negative_class(spark, model):
    row = explain(spark, model, "t09 t10")
    assert (row.margin, row.probability, row.prediction) == (0, 0.5, 0)
    assert (row.flip_tokens, row.flipped_margin) == (["t10"], 0.5)


def test_extreme_margins_give_probabilities_of_zero_and_one(spark, model):
    assert explain(spark, model, "t08 " * 1_000).probability == 0
    assert explain(spark, model, "t00 " * 1_000).probability == 1


def test_score_vectors_accepts_sparse_dense_and_null(spark, model):
    sparse = Vectors.sparse(13, {9: 1.0, 10: 4.0})
    vectors = [(sparse,), (Vectors.dense(sparse.toArray()),), (None,)]
    vectors_df = spark.createDataFrame(vectors, StructType().add("tfidf", VectorUDT()))
    rows = explain_predictions(model.score_vectors(vectors_df)).collect()
    expected = [("t10", -2), ("t09", 1)]
    assert [list(map(tuple, row.explanations)) for row in rows] == [
        expected,
        expected,
        [],
    ]
    assert [row.margin for row in rows] == [-1.5, -1.5, None]


def test_mismatched_dimensions_are_rejected(spark, model):
    with pytest.raises(ValueError, match="don't fit"):
        LogisticModel(model.vocabulary, np.ones(3), 0.0)
    wrong_size_df = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0}),)], ["tfidf"])
    with pytest.raises(Exception, match="sizes do not match"):
        model.score_vectors(wrong_size_df).collect()


def test_save_and_load_preserve_weights_and_text_settings(spark, tmp_path):
    settings = TextSettings(stop_words=("the",), token_chars=r"\p{L}")
    vocabulary = Vocabulary(["café", "null"], np.array([0.1 + 0.2, 2.0]), settings)
    original = LogisticModel(vocabulary, np.array([1 / 3, -1e-300]), 0.1)
    save_model(spark, original, str(tmp_path))
    loaded = load_logistic(spark, str(tmp_path))
    assert loaded.vocabulary.settings == settings
    assert explain(spark, loaded, "the CAFÉ null") == explain(
        spark, original, "the CAFÉ null"
    )
    assert explain(spark, loaded, "the CAFÉ null").known_tokens == 2


def test_incomplete_and_unknown_models_are_rejected(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    with pytest.raises(LookupError, match="previous"):
        load_logistic(spark, str(tmp_path), "previous")
    invalid_model = LogisticModel(
        model.vocabulary, model.coefficients, intercept="not a number"
    )
    with pytest.raises(FileExistsError):
        save_model(spark, invalid_model, str(tmp_path))
    with pytest.raises(ValueError):
        save_model(spark, invalid_model, str(tmp_path), overwrite=True)
    with pytest.raises(ValueError, match="not saved completely"):
        load_logistic(spark, str(tmp_path))


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(5), 5, "The range").num_rows == 5
    with pytest.raises(RowLimitExceededError, match="The range"):
        collect_bounded(spark.range(6), 5, "The range")


def test_join_fallback_for_large_model_matches_broadcast_scoring(spark, awkward_data):
    def load_models(**kwargs):
        return [
            load_logistic(spark, awkward_data, n, **kwargs)
            for n in ("previous", "current")
        ]

    broadcast_models = load_models()
    joined_models = load_models(max_broadcast_terms=3)
    assert all(isinstance(m, JoinedLogisticModel) for m in joined_models)
    posts = inputs.all_posts(spark, awkward_data)
    # Saved term indices have gaps and the broadcast model reindexes them, so only the order matches.
    terms_without_index = F.transform(
        "terms", lambda term: term.dropFields("term_index")
    )
    scores = [
        pair[1].score(posts).withColumn("terms", terms_without_index)
        for pair in (joined_models, broadcast_models)
    ]
    assert_same_rows(*map(rows_of, scores))
    flips = [
        diagnostics.find_prediction_flips(posts, *pair, "row_id")
        for pair in (joined_models, broadcast_models)
    ]
    assert_same_rows(*map(rows_of, flips))


def test_joined_model_can_be_saved_and_requires_no_unique_key(spark, model, tmp_path):
    save_model(
        spark,
        JoinedLogisticModel(model.term_table(spark), model.intercept),
        str(tmp_path),
    )
    rows = [(1, "t00"), (1, "t08"), (1, "t00"), (None, "t01 t01"), (None, None)]
    posts = create_local_df(spark, rows, "row_id bigint, text string")
    joined_model = load_logistic(spark, str(tmp_path), max_broadcast_terms=3)
    assert_same_rows(rows_of(joined_model.score(posts)), rows_of(model.score(posts)))
