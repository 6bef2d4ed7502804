"""Model selection experiments that train and compare multiple models.

Input corpora have columns ``row_id, text, label``. Untimed fits run concurrently, and only
their metrics, one row per fit, are collected to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordsway.execution import cached, run_concurrently, create_local_df
from wordsway.functions.sampling import key_bucket
from wordsway.functions.text import remove_words
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.logistic import LogisticTrainer
from wordsway.models.training import (
    Classifier,
    Trainer,
    fit_text_classifier,
    tokenized_training_set,
    training_set,
)
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.evaluation import confusion_counts, evaluate
from wordsway.operators.ranking import top_ranked
from wordsway.operators.terms import (
    TextSettings,
    content_words,
    select_vocabulary,
    sum_statistics,
    term_statistics,
    tokenize,
)
from wordsway.sources.tables import work_table

# Spark ML uses about 14 bytes per feature value during a fit, so this is 280 MB per core.
_FITTED_FEATURES_PER_CORE = 20_000_000
_MAX_CONCURRENT_FITS = 16


def _evaluate_model(model: Classifier, rows: DataFrame) -> Row:
    return evaluate(model.score(rows)).select("n", "accuracy").first()


def _evaluate_scorers(
    rows: DataFrame, scorers: Sequence[Callable[[DataFrame], DataFrame]]
) -> list[Row]:
    """Compute ``n`` and ``accuracy`` for each scorer's ``prediction`` column in a single pass."""
    prediction_cols = [f"prediction_{number}" for number in range(len(scorers))]
    for col_name, scorer in zip(prediction_cols, scorers, strict=True):
        rows = scorer(rows).select(*rows.columns, F.col("prediction").alias(col_name))
    predictions_df = rows.select(
        "label", F.posexplode(F.array(*prediction_cols)).alias("number", "prediction")
    )
    metrics_by_scorer = {
        row.number: row for row in evaluate(predictions_df, ["number"]).collect()
    }
    return [
        metrics_by_scorer.get(number, Row(n=0, accuracy=None))
        for number in range(len(scorers))
    ]


def compare_models(
    train_df: DataFrame,
    test_df: DataFrame,
    trainers: Sequence[Trainer],
    settings: TextSettings,
    side_by_side: bool = False,
) -> DataFrame:
    """Return held-out ``tn, fp, fn, tp`` and training and prediction seconds for each ``model``.

    Features are built once, and the build time is added to each model's training time.
    ``side_by_side`` runs the models concurrently, which is faster but makes the timings
    unreliable because the models share cluster resources.
    """
    spark = train_df.sparkSession
    with training_set(train_df, settings) as training:

        def benchmark_trainer(trainer: Trainer) -> tuple:
            fit_start = time.perf_counter()
            model = trainer.fit(training)
            fit_end = time.perf_counter()
            counts = confusion_counts(model.score(test_df)).drop("skipped").first()
            train_seconds = training.seconds + fit_end - fit_start
            return trainer.name, *counts, train_seconds, time.perf_counter() - fit_end

        rows = run_concurrently(
            spark, benchmark_trainer, trainers, len(trainers) if side_by_side else 1
        )
    schema = (
        "model string, tn bigint, fp bigint, fn bigint, tp bigint, train_seconds double, "
        "predict_seconds double"
    )
    return create_local_df(spark, rows, schema)


def _statistics_by_fold(posts: DataFrame, folds: int) -> DataFrame:
    fold_stats_dfs = [
        term_statistics(posts.filter(F.col("fold") == fold)).withColumn(
            "fold", F.lit(fold)
        )
        for fold in range(folds)
    ]
    return reduce(DataFrame.unionByName, fold_stats_dfs)


def _choose_fit_parallelism(spark: SparkSession, features_per_fit: int) -> int:
    """Choose the number of concurrent fits from the memory budget, at least two to cut idle time."""
    feature_budget = spark.sparkContext.defaultParallelism * _FITTED_FEATURES_PER_CORE
    return min(max(2, feature_budget // max(1, features_per_fit)), _MAX_CONCURRENT_FITS)


def cross_validate(
    corpus_df: DataFrame,
    penalties: Sequence[float],
    settings: TextSettings,
    folds: int = 3,
) -> DataFrame:
    """Return validation accuracy of ridge logistic regression by ``penalty`` and ``fold``.

    Vocabulary and IDF are refitted for each fold and shared across penalties. ``chosen`` marks the
    penalty with the highest mean accuracy; ties go to the larger penalty.

    Posts are tokenized once into a work table in shared storage, and term statistics are computed
    once. Each running fit holds its own copy of the features, so concurrency decreases as the
    corpus grows.
    """
    spark = corpus_df.sparkSession
    tokenized_df = content_words(corpus_df, settings).select(
        F.xxhash64("row_id").alias("key_hash"),
        "label",
        "tokens",
        key_bucket("row_id", folds).alias("fold"),
    )
    with (
        work_table(tokenized_df, "folds", partition_by="fold") as posts_df,
        cached(_statistics_by_fold(posts_df, folds)) as stats_df,
    ):
        total_features = stats_df.agg(F.sum("doc_freq")).first()[0] or 0
        parallelism = _choose_fit_parallelism(
            spark, total_features * (folds - 1) // folds
        )

        def evaluate_fold(fold: int) -> list[Row]:
            is_held_out = F.col("fold") == fold
            terms_df = select_vocabulary(
                sum_statistics(stats_df.filter(~is_held_out)), settings
            )
            vocabulary = Vocabulary.from_table(terms_df, settings)
            trainers = [LogisticTrainer(l2=penalty) for penalty in penalties]
            with tokenized_training_set(
                posts_df.filter(~is_held_out), vocabulary
            ) as training:
                models = run_concurrently(
                    spark, lambda trainer: trainer.fit(training), trainers, parallelism
                )
            validation_df = vocabulary.vectorize(posts_df.filter(is_held_out)).select(
                "label", "tfidf"
            )
            return _evaluate_scorers(
                validation_df, [model.score_vectors for model in models]
            )

        metrics_by_fold = run_concurrently(
            spark, evaluate_fold, range(folds), max(1, parallelism // len(penalties))
        )
    metrics_by_penalty = dict(
        zip(penalties, zip(*metrics_by_fold, strict=True), strict=True)
    )
    best_penalty = max(
        penalties,
        key=lambda p: (fmean(row.accuracy or 0 for row in metrics_by_penalty[p]), p),
    )
    rows = [
        (penalty, fold, result.n, result.accuracy, penalty == best_penalty)
        for penalty, results in metrics_by_penalty.items()
        for fold, result in enumerate(results)
    ]
    schema = "penalty double, fold int, validation_rows bigint, accuracy double, chosen boolean"
    return create_local_df(spark, rows, schema)


def accuracy_by_training_size(
    train_df: DataFrame,
    test_df: DataFrame,
    bucket_limits: Sequence[int],
    settings: TextSettings,
) -> DataFrame:
    """Compute a learning curve by refitting on training rows with ``bucket`` below each limit."""

    def evaluate_bucket_limit(limit: int) -> tuple:
        subset_df = train_df.filter(F.col("bucket") < limit)
        model = fit_text_classifier(subset_df, LogisticTrainer(), settings)
        train_metrics = _evaluate_model(model, subset_df)
        test_metrics = _evaluate_model(model, test_df)
        return (
            limit,
            train_metrics.n,
            len(model.vocabulary),
            train_metrics.accuracy,
            test_metrics.accuracy,
        )

    schema = (
        "bucket_limit int, training_rows bigint, vocabulary_size int, training_accuracy double, "
        "accuracy double"
    )
    spark = train_df.sparkSession
    return create_local_df(
        spark, run_concurrently(spark, evaluate_bucket_limit, bucket_limits), schema
    )


def compare_stop_lists(
    train_df: DataFrame,
    test_df: DataFrame,
    stop_lists: Mapping[str, tuple[str, ...]],
    settings: TextSettings = TextSettings(),
) -> DataFrame:
    """Return tokens removed (train and test) and logistic regression metrics per stop list."""
    corpus_df = tokenize(
        train_df.unionByName(test_df), token_chars=settings.token_chars
    )

    def evaluate_stop_list(name: str) -> tuple:
        stop_words = stop_lists[name]
        removed_per_post = F.size("tokens") - F.size(remove_words("tokens", stop_words))
        model = fit_text_classifier(
            train_df, LogisticTrainer(), replace(settings, stop_words=stop_words)
        )
        removed_tokens = corpus_df.agg(F.sum(removed_per_post)).first()[0]
        return (
            name,
            removed_tokens,
            len(model.vocabulary),
            _evaluate_model(model, test_df).accuracy,
        )

    schema = (
        "list_name string, removed_tokens bigint, vocabulary_size int, accuracy double"
    )
    spark = train_df.sparkSession
    return create_local_df(
        spark, run_concurrently(spark, evaluate_stop_list, stop_lists), schema
    )


def compare_forest_sizes(
    train_df: DataFrame,
    test_df: DataFrame,
    term_limits: Sequence[int],
    depths: Sequence[int],
    settings: TextSettings,
) -> DataFrame:
    """Return held-out accuracy and training time of a forest for each vocabulary size and depth.

    Shallower forests are intermediate stages of the deepest one, so each vocabulary needs only one
    fit. Smaller vocabularies are prefixes of the largest, so features are built once and the build
    time is added to each forest's training time. All forests are evaluated in a single pass over
    the held-out posts.
    """
    trainer, stages = ForestTrainer(max_depth=max(depths)), []
    with training_set(
        train_df, replace(settings, max_terms=max(term_limits))
    ) as training:
        for limit in term_limits:
            fit_start = time.perf_counter()
            stages += [
                (
                    limit,
                    depth,
                    forest,
                    training.seconds + time.perf_counter() - fit_start,
                )
                for depth, forest in enumerate(trainer.grow(training, limit))
                if depth in depths
            ]
    tokenized_df = training.vocabulary.tokenize(test_df).select("label", "tokens")
    results = _evaluate_scorers(
        tokenized_df, [forest.score_tokens for _, _, forest, _ in stages]
    )
    rows = [
        (limit, depth, len(forest.vocabulary), result.n, result.accuracy, train_seconds)
        for (limit, depth, forest, train_seconds), result in zip(
            stages, results, strict=True
        )
    ]
    schema = (
        "term_limit int, max_depth int, vocabulary_size int, heldout_rows bigint, "
        "accuracy double, train_seconds double"
    )
    return create_local_df(train_df.sparkSession, rows, schema)


def term_stability(
    train_df: DataFrame, settings: TextSettings, resamples: int = 10, k: int = 30
) -> DataFrame:
    """Measure how often each direction's top ``k`` terms stay there across bootstrap resamples.

    If a term drops out or its coefficient changes sign, its rank depends on only a few posts.
    Resamples reuse the cached features and differ only in their sample weights.
    """
    spark = train_df.sparkSession
    with training_set(train_df, settings) as training:
        trainers = [
            LogisticTrainer(resample_seed=seed) for seed in (None, *range(resamples))
        ]
        full_model, *bootstrap_models = run_concurrently(
            spark, lambda trainer: trainer.fit(training), trainers
        )
    bootstrap_coefs = np.array([model.coefficients for model in bootstrap_models])
    token_order = np.argsort(np.array(full_model.vocabulary.tokens, dtype=object))

    def get_top_terms(direction: str, sign: int) -> DataFrame:
        top_indices = token_order[
            np.argsort(-sign * bootstrap_coefs[:, token_order], kind="stable")[:, :k]
        ]
        times_in_top = np.bincount(
            top_indices.ravel(), minlength=len(full_model.vocabulary)
        )
        terms_df = full_model.vocabulary.table(
            spark,
            coefficient=full_model.coefficients,
            lowest_coefficient=bootstrap_coefs.min(axis=0),
            highest_coefficient=bootstrap_coefs.max(axis=0),
            times_in_top=times_in_top.astype(np.int32),
            stability=times_in_top / resamples,
        ).drop("term_index", "idf")
        ranked_df = top_ranked(
            terms_df, [F.desc(sign * F.col("coefficient")), "token"], k
        )
        return ranked_df.select(
            F.lit(direction).alias("direction"),
            "*",
            F.lit(resamples).alias("resamples"),
        )

    return get_top_terms("positive", +1).unionByName(get_top_terms("negative", -1))
