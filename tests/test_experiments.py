"""Tests for jobs that train multiple models."""

import random
from collections import Counter
from statistics import fmean

from pyspark.sql import functions as F

from tests.helpers import (
    reference_bucket,
    reference_corpus,
    reference_tokens,
    reference_vocabulary,
)
from wordsway.execution import create_local_df
from wordsway.functions.sampling import key_bucket
from wordsway.models import experiments
from wordsway.models.experiments import (
    compare_forest_sizes,
    cross_validate,
    term_stability,
)
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.models.training import fit_text_classifier
from wordsway.operators.evaluation import evaluate
from wordsway.operators.terms import TextSettings
from wordsway.plans import studies
from wordsway.sources import storage


def training_posts(data_dir: str, stop_list: str = "english") -> list[dict]:
    return [
        post for post in reference_corpus(data_dir, stop_list) if post["is_training"]
    ]


def count_heldout_labels(data_dir: str) -> Counter:
    return Counter(
        post["label"] for post in reference_corpus(data_dir) if not post["is_training"]
    )


def make_posts_with_read_counter(spark):
    """Return a DataFrame of 200 synthetic posts and an accumulator that counts row reads."""
    rng = random.Random(5)
    rows = []
    rows_read = spark.sparkContext.accumulator(0)
    for row_id in range(200):
        words = rng.choices("good bad the day tea rain sun".split(), k=rng.randrange(7))
        sentiment = words.count("good") - words.count("bad") + rng.gauss(0, 1)
        rows.append(
            (row_id, " ".join([*words, f"rare{row_id % 29}"]), float(sentiment > 0))
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    schema = "row_id bigint, text string, label double"
    return (
        create_local_df(spark, rows, schema).coalesce(2).mapInArrow(count_rows, schema),
        rows_read,
    )


def test_confusion_matrices_cover_all_heldout_posts(spark, medium_data):
    cells = studies.heldout_confusion_matrices(spark, medium_data).collect()
    label_counts = count_heldout_labels(medium_data)
    assert len({cell[:3] for cell in cells}) == 8
    assert all(cell.label_rows == label_counts[cell.label] for cell in cells)
    for model in ("Logistic Regression", "Random Forest"):
        model_cells = [cell for cell in cells if cell.model == model]
        assert sum(cell.n for cell in model_cells) == label_counts.total()
        assert (
            sum(cell.n for cell in model_cells if cell.label == cell.prediction)
            > 0.73 * label_counts.total()
        )


def test_model_comparison_reports_timings_and_releases_cache(spark, small_data):
    spark.catalog.clearCache()
    rows = studies.model_comparison(spark, small_data).collect()
    assert [row.model for row in rows] == ["Logistic Regression", "Random Forest"]
    assert all(row.train_seconds > 0 and row.predict_seconds > 0 for row in rows)
    assert all(row.recall == row.accuracy > 0.55 for row in rows)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_cross_validation_selects_penalty_with_best_mean_accuracy(spark, medium_data):
    rows = studies.cross_validate_logistic(spark, medium_data).collect()
    fold_sizes = Counter(
        reference_bucket(post["row_id"], 3) for post in reference_corpus(medium_data)
    )
    assert len({(row.penalty, row.fold) for row in rows}) == 12
    assert all(
        row.validation_rows == fold_sizes[row.fold] and row.accuracy > 0.73
        for row in rows
    )
    means = {
        a.penalty: fmean(b.accuracy for b in rows if b.penalty == a.penalty)
        for a in rows
    }
    assert [row.penalty for row in rows if row.chosen] == [
        max(means, key=means.get)
    ] * 3


def test_cross_validation_scans_input_once_and_matches_separate_fits(spark):
    posts, rows_read = make_posts_with_read_counter(spark)
    rows = cross_validate(posts, (0.01, 1.0), TextSettings()).collect()
    assert rows_read.value == 200
    assert (
        storage.matching_paths(spark, f"{storage.get_shared_folder(spark)}/folds-*")
        == []
    )
    for row in rows[::2]:
        is_held_out = key_bucket("row_id", 3) == row.fold
        reference_model = fit_text_classifier(
            posts.filter(~is_held_out), LogisticTrainer(l2=row.penalty)
        )
        metrics = evaluate(reference_model.score(posts.filter(is_held_out))).first()
        assert (row.validation_rows, row.accuracy) == (metrics.n, metrics.accuracy)


def test_cross_validation_runs_two_concurrent_fits_on_large_corpus(spark, monkeypatch):
    active_fits = []
    concurrency_levels = []
    original_fit = LogisticTrainer.fit

    def spy_fit(trainer, training):
        active_fits.append(trainer)
        concurrency_levels.append(len(active_fits))
        model = original_fit(trainer, training)
        active_fits.pop()
        return model

    monkeypatch.setattr(LogisticTrainer, "fit", spy_fit)
    monkeypatch.setattr(experiments, "_FITTED_FEATURES_PER_CORE", 1)
    cross_validate(
        make_posts_with_read_counter(spark)[0], (1.0, 2.0, 3.0), TextSettings(), folds=2
    )
    assert len(concurrency_levels) == 6 and max(concurrency_levels) == 2


def test_learning_curve_refits_vocabulary_and_model_per_training_size(
    spark, medium_data
):
    rows = studies.learning_curve(spark, medium_data).collect()
    assert [row.bucket_limit for row in rows] == [1_750, 3_500, 5_250, 7_000]
    corpus = reference_corpus(medium_data)
    for row in rows:
        posts = [
            post
            for post in corpus
            if reference_bucket(post["row_id"]) < row.bucket_limit
        ]
        assert row.training_rows == len(posts)
        assert row.vocabulary_size == len(reference_vocabulary(posts))
        assert row.training_accuracy > row.accuracy > 0.7


def test_fits_one_model_per_stop_list_including_blank_list(spark, awkward_data):
    rows = studies.stop_list_comparison(spark, awkward_data).collect()
    assert [row.list_name for row in rows] == ["blank", "english"]
    for row in rows:
        posts = reference_corpus(awkward_data, row.list_name)
        num_removed = sum(
            len(reference_tokens(post["text"])) - len(post["tokens"]) for post in posts
        )
        vocabulary = reference_vocabulary(training_posts(awkward_data, row.list_name))
        assert (row.removed_tokens, row.vocabulary_size) == (
            num_removed,
            len(vocabulary),
        )


def test_stop_list_models_meet_accuracy_threshold(spark, medium_data):
    rows = studies.stop_list_comparison(spark, medium_data).collect()
    assert len(rows) == 3 and all(row.accuracy > 0.7 for row in rows)


def test_forest_size_comparison_covers_parameter_grid(spark, medium_data):
    rows = studies.forest_size_comparison(spark, medium_data).collect()
    assert [row[:2] for row in rows] == [
        (1_000, 5),
        (1_000, 10),
        (5_000, 5),
        (5_000, 10),
    ]
    num_terms = len(reference_vocabulary(training_posts(medium_data)))
    for row in rows:
        assert row.vocabulary_size == min(row.term_limit, num_terms)
        assert (
            row.heldout_rows == count_heldout_labels(medium_data).total()
            and row.accuracy > 0.73
        )
    assert 0 < rows[0].train_seconds < rows[1].train_seconds


def test_forest_size_comparison_shares_input_scans(spark):
    posts, rows_read = make_posts_with_read_counter(spark)
    train = posts.filter(F.col("row_id") < 140)
    test = posts.filter(F.col("row_id") >= 140)
    rows = compare_forest_sizes(train, test, (3, 9), (1, 2), TextSettings()).collect()
    # One scan each for vocabulary fitting, feature extraction and test set scoring.
    assert rows_read.value == 3 * 200
    for row in rows[1:3]:
        settings = TextSettings(max_terms=row.term_limit)
        reference_model = fit_text_classifier(
            train, ForestTrainer(max_depth=row.max_depth), settings
        )
        assert (row.heldout_rows, row.accuracy) == evaluate(
            reference_model.score(test)
        ).first()[:2]


def test_term_stability_distinguishes_signal_from_noise(spark):
    signal = [("good", 1.0), ("bad", 0.0)] * 200
    noise = [
        (f"word{n}", float(i % 5 < 2 + n % 2)) for n in range(6) for i in range(40)
    ]
    empty_posts = [("", 0.0), ("", 1.0)] * 50
    rows = [(row_id, *post) for row_id, post in enumerate(signal + noise + empty_posts)]
    posts = create_local_df(spark, rows, "row_id bigint, text string, label double")
    report = term_stability(posts, TextSettings(), resamples=6, k=2).collect()
    top_term_stability = {row.token: row.stability for row in report if row.rank == 1}
    assert top_term_stability == {"good": 1.0, "bad": 1.0}
    assert len(report) == 4 and all(
        row.stability < 1 for row in report if row.rank == 2
    )


def test_stability_report_lists_thirty_terms_per_direction(spark, small_data):
    report = studies.top_term_stability(spark, small_data).collect()
    assert Counter(row.direction for row in report) == {"positive": 30, "negative": 30}
    assert all(0 <= row.times_in_top <= row.resamples for row in report)
