"""Tests for logistic regression training, using a dense reference solver and held-out posts."""

import math
import shutil
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from tests.awkward_tables import write_rows
from tests.exact_logistic import (
    build_design_matrix,
    optimality_gap,
    mean_loss,
    minimise,
    objective,
)
from tests.helpers import (
    assert_same_rows,
    reference_bucket,
    reference_corpus,
    reference_stop_words,
    reference_tokens,
    reference_vocabulary,
    rows_of,
    read_table_rows,
)
from wordsway.execution import create_local_df
from wordsway.models.anchored import fit_anchored
from wordsway.models.logistic import LogisticTrainer
from wordsway.models.store import load_logistic
from wordsway.models.training import (
    NotConvergedError,
    fit_text_classifier,
    training_set,
)
from wordsway.models.vocabulary import MAX_BROADCAST_TERMS
from wordsway.plans import inputs, training


@pytest.fixture(scope="module")
def problem(small_data):
    posts = [post for post in reference_corpus(small_data) if post["is_training"]]
    idf = reference_vocabulary(posts)
    return idf, *build_design_matrix(posts, idf)


@pytest.fixture(scope="module")
def term_weights(spark, small_data):
    return rows_of(training.logistic_term_weights(spark, small_data))


def to_weight_vector(rows: list[dict], tokens) -> np.ndarray:
    coefficients = {row["token"]: row["coefficient"] for row in rows}
    (intercept,) = {row["intercept"] for row in rows}
    return np.array([*(coefficients[token] for token in tokens), intercept])


def test_term_weights_match_vocabulary_and_reach_near_optimal_loss(
    problem, term_weights
):
    idf, features, labels = problem
    sorted_weights = sorted(term_weights, key=lambda row: row["term_index"])
    assert {row["token"]: row["idf"] for row in sorted_weights} == pytest.approx(idf)
    assert [row["token"] for row in sorted_weights] == list(idf)
    min_loss = mean_loss(features, labels, minimise(features, labels))
    assert (
        mean_loss(features, labels, to_weight_vector(term_weights, idf))
        < min_loss + 0.01
    )


def test_training_curve_decreases_from_intercept_only_loss_to_final_loss(
    spark, small_data, problem, term_weights
):
    idf, features, labels = problem
    curve = (
        training.logistic_training_curve(spark, small_data)
        .orderBy("iteration")
        .collect()
    )
    assert [row.iteration for row in curve] == list(range(len(curve))) and len(
        curve
    ) <= 51
    pos_rate = labels.mean()
    entropy = -pos_rate * math.log(pos_rate) - (1 - pos_rate) * math.log(1 - pos_rate)
    assert curve[0].log_loss == pytest.approx(entropy)
    assert all(curr.log_loss <= prev.log_loss for prev, curr in pairwise(curve))
    final_loss = mean_loss(features, labels, to_weight_vector(term_weights, idf))
    assert curve[-1].log_loss == pytest.approx(final_loss, abs=1e-6)


def test_ridge_converges_to_optimum(spark, small_data, problem):
    idf, features, labels = problem
    weights = to_weight_vector(
        rows_of(training.ridge_logistic_weights(spark, small_data)), idf
    )
    assert optimality_gap(features, labels, weights, l2=0.01) < 2e-5


def test_lasso_matches_reference_objective_and_sparsity(spark, small_data, problem):
    idf, features, labels = problem
    rows = rows_of(training.lasso_logistic_terms(spark, small_data))
    exact_weights = minimise(features, labels, l1=0.002)
    expected = objective(features, labels, exact_weights, l1=0.002)
    actual = objective(features, labels, to_weight_vector(rows, idf), l1=0.002)
    assert actual == pytest.approx(expected, abs=2e-5)
    assert (
        abs(sum(row["selected"] for row in rows) - np.count_nonzero(exact_weights[:-1]))
        <= 3
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_refresh_converges_and_preserves_unused_terms(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    rows = rows_of(training.refresh_saved_logistic(spark, data_dir, str(tmp_path)))
    posts = [
        {**post, "tokens": reference_tokens(post["text"])}
        for post in reference_corpus(data_dir)
    ]
    corpus_tokens = {token for post in posts for token in post["tokens"]}
    saved_terms = [
        row
        for row in read_table_rows(data_dir, "saved_terms")
        if row["model_name"] == "current"
    ]
    idf = {
        row["token"]: row["idf"] for row in saved_terms if row["token"] in corpus_tokens
    }
    anchor = np.array(
        [row["coefficient"] for row in saved_terms if row["token"] in corpus_tokens]
    )

    assert (
        optimality_gap(
            *build_design_matrix(posts, idf), to_weight_vector(rows, idf), 0.01, anchor
        )
        < 2e-5
    )
    assert len(rows) == len(saved_terms)
    assert all(
        row["coefficient"] == row["old_coefficient"] for row in rows if not row["posts"]
    )
    assert {row["token"]: row["posts"] for row in rows if row["posts"]} == {
        token: sum(token in post["tokens"] for post in posts) for token in idf
    }
    assert load_logistic(spark, str(tmp_path)).intercept == rows[0]["intercept"]


def test_refresh_handles_model_too_large_to_broadcast(spark, awkward_data, tmp_path):
    shutil.copy(f"{awkward_data}/tweets.parquet", tmp_path)
    saved_terms = [
        tuple(row.values()) for row in read_table_rows(awkward_data, "saved_terms")
    ]
    unused_terms = [
        ("current", 1_000 + n, f"added{n}", 1.0, 0.5)
        for n in range(MAX_BROADCAST_TERMS)
    ]
    write_rows(tmp_path, "saved_terms", saved_terms + unused_terms)
    refreshed_df = training.refresh_saved_logistic(spark, str(tmp_path))
    is_added = F.col("token").startswith("added")
    assert refreshed_df.filter(is_added).filter(
        "posts = 0 AND coefficient = 0.5"
    ).count() == len(unused_terms)
    expected = rows_of(training.refresh_saved_logistic(spark, awkward_data))
    assert_same_rows(rows_of(refreshed_df.filter(~is_added)), expected)


def test_fit_raises_at_iteration_limit_when_convergence_is_required(spark, small_data):
    corpus = inputs.corpus(spark, small_data)
    settings = inputs.english_settings(spark, small_data)
    with training_set(corpus, settings) as features:
        unconverged_model = LogisticTrainer(max_iterations=2).fit(features)
        with pytest.raises(NotConvergedError):
            LogisticTrainer(max_iterations=2, must_converge=True).fit(features)
        with pytest.raises(NotConvergedError):
            fit_anchored(features, unconverged_model, 0.001, max_passes=1)


def test_refresh_on_empty_corpus_preserves_coefficients(spark, empty_data):
    rows = rows_of(training.refresh_saved_logistic(spark, empty_data))
    assert rows and all(row["coefficient"] == row["old_coefficient"] for row in rows)


def test_heldout_predictions_are_complete_and_accurate(spark, medium_data):
    rows = rows_of(training.logistic_heldout_predictions(spark, medium_data))
    heldout = [
        post for post in reference_corpus(medium_data) if not post["is_training"]
    ]
    assert sorted(row["row_id"] for row in rows) == sorted(
        post["row_id"] for post in heldout
    )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)
    assert np.mean([row["prediction"] == row["label"] for row in rows]) > 0.73


def test_heldout_explanations_match_term_weights(spark, small_data, term_weights):
    terms = {row["token"]: row for row in term_weights}
    rows = rows_of(training.heldout_explanations(spark, small_data))
    assert len(rows) == sum(
        not post["is_training"] for post in reference_corpus(small_data)
    )
    for row in rows:
        tokens = reference_tokens(row["text"])
        contributions = {
            token: tokens.count(token)
            * terms[token]["idf"]
            * terms[token]["coefficient"]
            for token in terms.keys() & tokens
        }
        top_tokens = sorted(
            contributions,
            key=lambda t: (-abs(contributions[t]), terms[t]["term_index"]),
        )[:10]
        assert [pair["token"] for pair in row["explanations"]] == top_tokens
        assert (
            row["top_neg_tokens"]
            == [token for token in top_tokens if contributions[token] < 0][:5]
        )
        assert row["prediction"] == (
            term_weights[0]["intercept"] + sum(contributions.values()) > 0
        )


def test_top_terms_report_lists_highest_and_lowest_coefficients(
    spark, small_data, term_weights
):
    report = (
        training.logistic_top_terms_report(spark, small_data).orderBy("rank").collect()
    )
    for direction, sign in {"positive": -1, "negative": 1}.items():
        expected = sorted(
            term_weights, key=lambda row: (sign * row["coefficient"], row["token"])
        )
        actual = [row.token for row in report if row.direction == direction]
        assert actual == [row["token"] for row in expected[:30]]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_document_explanations_cover_heldout_split(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    expected = [
        (row["doc_id"], labels[row["doc_id"]])
        for row in read_table_rows(data_dir, "documents")
        if row["text"] and labels.get(row["doc_id"]) in (0, 1)
        if reference_bucket(row["doc_id"]) >= 7_000
    ]
    rows = training.explain_labelled_documents(spark, data_dir).collect()
    assert sorted((row.doc_id, row.label) for row in rows) == sorted(expected)
    assert max(len(row.explanations) for row in rows) == 10


def test_document_contributions_equal_feature_times_coefficient(spark, awkward_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(awkward_data, "labels")
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(awkward_data, "documents")
    }
    train_rows = [
        (doc_id, text, float(labels[doc_id]))
        for doc_id, text in texts.items()
        if text and labels.get(doc_id) in (0, 1) and reference_bucket(doc_id) < 7_000
    ]
    stop_words = reference_stop_words(awkward_data)
    idf = reference_vocabulary(
        [{"tokens": reference_tokens(text, stop_words)} for _, text, _ in train_rows]
    )
    models, original_fit = [], LogisticTrainer.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LogisticTrainer,
            "fit",
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        rows = training.explain_labelled_documents(spark, awkward_data).collect()
    weights = dict(zip(idf, models[0].coefficients, strict=True))
    for row in rows:
        tokens = reference_tokens(texts[row.doc_id])
        contributions = {
            t: tokens.count(t) * idf[t] * weights[t] for t in idf if t in tokens
        }
        top_contributions = sorted(
            contributions.items(), key=lambda pair: -abs(pair[1])
        )[:10]
        assert row.explanations == [
            (token, pytest.approx(value)) for token, value in top_contributions
        ]


def test_feed_predictions_agree_with_mllib_pipeline(spark, medium_data):
    stop_words = sorted(reference_stop_words(medium_data))
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9_ء-ي]+"),
        StopWordsRemover(inputCol="words", outputCol="kept", stopWords=stop_words),
        CountVectorizer(inputCol="kept", outputCol="counts", minDF=5),
        IDF(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=50, predictionCol="stock"),
    ]
    mllib_model = Pipeline(stages=stages).fit(
        inputs.corpus(spark, medium_data).coalesce(1)
    )
    expected_df = mllib_model.transform(
        inputs.current_feed(spark, medium_data).fillna("", "text")
    )
    joined_df = training.train_save_and_score_feed(spark, medium_data).join(
        expected_df, "tweet_id"
    )
    assert joined_df.selectExpr("avg(int(prediction = stock))").first()[0] >= 0.9


def test_reloaded_model_matches_original_feed_scores(spark, awkward_data):
    corpus = inputs.corpus(spark, awkward_data)
    settings = inputs.english_settings(spark, awkward_data)
    original_model = fit_text_classifier(corpus, LogisticTrainer(), settings)
    scored_df = training.train_save_and_score_feed(spark, awkward_data)
    expected_df = original_model.score(inputs.current_feed(spark, awkward_data)).select(
        *scored_df.columns
    )
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())
    tweet_ids = {row["tweet_id"] for row in read_table_rows(awkward_data, "tweet_feed")}
    assert scored_df.count() == len(tweet_ids)


def test_training_rejects_empty_vocabulary(spark):
    posts = create_local_df(
        spark, [(1, "just once", 1.0)], "row_id bigint, text string, label double"
    )
    with pytest.raises(ValueError, match="vocabulary is empty"):
        fit_text_classifier(posts, LogisticTrainer())


def test_single_class_training_yields_constant_predictions(spark):
    posts = spark.range(9).select(
        F.col("id").alias("row_id"),
        F.lit("tea").alias("text"),
        F.lit(1.0).alias("label"),
    )
    scored_df = fit_text_classifier(posts, LogisticTrainer()).score(posts)
    assert {(row.probability, row.prediction) for row in scored_df.collect()} == {
        (1.0, 1.0)
    }
