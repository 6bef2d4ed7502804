"""Test tokenization, stop words, vocabulary and TF-IDF against known values and Spark ML."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover

from tests.helpers import assert_same_rows, reference_tokens, rows_of
from wordsway.execution import create_local_df
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.terms import (
    TextSettings,
    fit_vocabulary,
    remove_stop_words,
    tokenize,
)
from wordsway.plans import features, inputs

FOUR_POSTS = [
    "good good good day",
    "bad day",
    "good bad day",
    "rare rare rare rare rare day",
]


def texts(spark, values):
    return create_local_df(spark, enumerate(values), "row_id bigint, text string")


@pytest.mark.parametrize(
    ("text", "tokens", "content"),
    [
        # The username and URL are fictitious.
        (
            "@Sam_9 LOVED it!! http://x.example/B3",
            "sam_9 loved it http x example b3",
            None,
        ),
        ("I don't like it, isn't good", "i don t like it isn t good", "like isn good"),
        ("not good, not good", "not good not good", "good good"),
        ("café über Straße", "caf ber stra e", "caf ber stra e"),
        ("&quot;wow&quot; :-) <3", "quot wow quot 3", "quot wow quot 3"),
        ("مرحبا ok ١٢ 12", "مرحبا ok 12", "مرحبا ok 12"),
        ("كَتَب", "ك ت ب", None),
        ("the and of", "the and of", ""),
        ("   ", "", ""),
        (None, "", ""),
    ],
)
def test_tokenizes_and_removes_default_stop_words(spark, text, tokens, content):
    row = remove_stop_words(tokenize(texts(spark, [text]))).first()
    assert row.tokens == tokens.split()
    assert content is None or row.tokens_clean == content.split()


@pytest.mark.parametrize("icu", ["true", "false"])
def test_tokenizer_matches_reference_across_code_points(spark, icu):
    characters = [chr(code) for code in range(0x1_0500) if not 0xD800 <= code < 0xE000]
    text = "A".join(characters)
    conf_key = "spark.sql.icu.caseMappings.enabled"
    session = spark.newSession()
    session.conf.set(conf_key, icu)
    assert tokenize(texts(session, [text])).first().tokens == reference_tokens(text)


def test_token_chars_and_stop_words_are_configurable(spark):
    tokenized = tokenize(texts(spark, ["Café isn't THE #1"]), token_chars=r"\p{L}'")
    assert remove_stop_words(tokenized, ["The"]).first().tokens_clean == [
        "café",
        "isn't",
    ]
    assert remove_stop_words(tokenized, []).first().tokens_clean == [
        "café",
        "isn't",
        "the",
    ]


def test_vocabulary_matches_hand_computed_values(spark):
    vocabulary_df = fit_vocabulary(texts(spark, FOUR_POSTS), TextSettings(min_posts=2))
    assert [tuple(row) for row in vocabulary_df.collect()] == [
        ("day", 0, 4, 4, 0.0),
        ("good", 1, 4, 2, pytest.approx(math.log(5 / 3))),
        ("bad", 2, 2, 2, pytest.approx(math.log(5 / 3))),
    ]


def test_terms_are_filtered_by_document_frequency_and_ranked_by_total_count(spark):
    posts = texts(spark, FOUR_POSTS)
    assert Vocabulary.fit(posts, TextSettings(min_posts=1, max_terms=1)).tokens == [
        "rare"
    ]
    assert Vocabulary.fit(posts, TextSettings(min_posts=9)).tokens == []


def test_posts_without_tokens_count_towards_idf(spark):
    vocabulary = Vocabulary.fit(
        texts(spark, ["tea", "?!", None]), TextSettings(min_posts=1)
    )
    assert list(vocabulary.idf) == [pytest.approx(math.log(4 / 2))]


def test_feature_rows_include_zero_idf_terms(spark):
    posts = texts(spark, FOUR_POSTS)
    vocabulary = Vocabulary.fit(posts, TextSettings(min_posts=2))
    rows = vocabulary.feature_rows(
        vocabulary.vectorize(vocabulary.tokenize(posts)), "row_id"
    )
    assert [tuple(row) for row in rows.filter("row_id = 0").collect()] == [
        (0, "day", 0, 1, 0.0),
        (0, "good", 1, 3, pytest.approx(1.532477)),
    ]


def test_tfidf_features_match_spark_ml_pipeline(spark, small_data):
    train_df, _ = inputs.train_and_heldout(spark, small_data)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern="[a-z0-9_ء-ي]+", gaps=False
        ),
        StopWordsRemover(inputCol="words", outputCol="content"),
        CountVectorizer(inputCol="content", outputCol="counts", minDF=5),
        IDF(inputCol="counts", outputCol="weights"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(train_df)
    tokens = pipeline_model.stages[2].vocabulary
    expected = [
        {"row_id": row.row_id, "token": tokens[index], "tfidf": float(value)}
        for row in pipeline_model.transform(inputs.corpus(spark, small_data)).collect()
        for index, value in zip(row.weights.indices, row.weights.values, strict=True)
    ]
    actual_df = features.tfidf_features(spark, small_data).select(
        "row_id", "token", "tfidf"
    )
    assert_same_rows(rows_of(actual_df), expected)


def test_vocabulary_does_not_depend_on_partitioning(spark, small_data, monkeypatch):
    corpus = inputs.corpus(spark, small_data)
    settings = TextSettings(max_terms=120)
    baseline, repartitioned = (
        Vocabulary.fit(corpus.repartition(n), settings) for n in (1, 7)
    )
    assert len(baseline) == 120 and baseline.tokens == repartitioned.tokens
    monkeypatch.setattr("wordsway.operators.ranking._MAX_MERGED_ROWS", 400)
    assert Vocabulary.fit(corpus, settings).tokens == baseline.tokens


def test_feature_table_has_one_row_per_post(spark, awkward_data, tmp_path):
    long_df = features.tfidf_features(spark, awkward_data, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "features"))
    assert stored_df.count() == inputs.corpus(spark, awkward_data).count()
    assert stored_df.count() > long_df.select("row_id").distinct().count()
    vocabulary_df = spark.read.parquet(str(tmp_path / "vocabulary"))
    assert_same_rows(
        rows_of(vocabulary_df), rows_of(features.fit_vocabulary(spark, awkward_data))
    )
