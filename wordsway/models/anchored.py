"""Logistic regression with L2 regularisation towards prior weights.

Spark ML can only regularise coefficients towards zero. Here each pass over the posts is one
aggregation by term, which computes the gradient and the diagonal of the Hessian. L-BFGS
preconditioned with that diagonal typically converges in ten to thirty passes.

Weight arrays in this module hold one value per term, followed by the intercept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.execution import collect_bounded
from wordsway.functions.contributions import total
from wordsway.functions.metrics import log_loss
from wordsway.functions.shapes import vector_values
from wordsway.models.logistic import JoinedLogisticModel, LogisticModel
from wordsway.models.training import NotConvergedError, TrainingSet, training_set
from wordsway.models.vocabulary import MAX_BROADCAST_TERMS, Vocabulary, scale_vectors
from wordsway.operators.terms import term_statistics, tokenize

_FEATURES_PER_TASK = 50_000
_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_EPSILON = 1e-12


class AnchoredFit(NamedTuple):
    """A fitted model, with per-weight post counts and the Hessian diagonal of the mean loss."""

    model: LogisticModel
    posts: np.ndarray
    curvature: np.ndarray


class _OptimizerState(NamedTuple):
    weights: np.ndarray
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray
    posts: np.ndarray


def _aggregate_by_weight(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Aggregate the post count, loss, gradient and curvature for each active weight.

    The intercept is treated as a final term that occurs once in every post.
    """
    posts = scale_vectors(df, "tfidf", weights[:-1], "weighted").select(
        "label",
        F.unwrap_udt("tfidf").alias("features"),
        total(vector_values("weighted"), weights[-1]).alias("margin"),
    )
    entries = posts.withColumn("loss", log_loss("label", "margin")).selectExpr(
        "label",
        "loss",
        "1 / (1 + exp(-margin)) AS probability",
        f"array_append(features.indices, {len(weights) - 1}) AS position",
        "array_append(features.values, 1D) AS value",
    )
    return (
        entries.selectExpr(
            "label", "loss", "probability", "inline(arrays_zip(position, value))"
        )
        .groupBy("position")
        .agg(
            F.expr("count(*) AS posts"),
            F.expr("sum(loss) AS loss"),
            F.expr("sum((probability - label) * value) AS gradient"),
            F.expr("sum(probability * (1 - probability) * value * value) AS curvature"),
        )
    )


def _evaluate_objective(
    training: TrainingSet,
    weights: np.ndarray,
    prior_weights: np.ndarray,
    penalties: np.ndarray,
) -> _OptimizerState:
    table = _aggregate_by_weight(
        training.in_tasks_of(_FEATURES_PER_TASK), weights
    ).toArrow()

    def to_dense(name: str) -> np.ndarray:
        sums = np.zeros(len(weights))
        sums[table["position"].to_numpy()] = table[name].to_numpy()
        return sums

    num_posts = max(training.posts, 1)
    delta = weights - prior_weights
    return _OptimizerState(
        weights,
        objective=float(to_dense("loss")[-1] / num_posts + penalties @ delta**2 / 2),
        gradient=to_dense("gradient") / num_posts + penalties * delta,
        curvature=to_dense("curvature") / num_posts,
        posts=to_dense("posts").astype(np.int64),
    )


def _compute_lbfgs_direction(
    states: list[_OptimizerState], penalties: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion (Nocedal, 1980), initialised with the Hessian diagonal."""
    recent = states[-_LBFGS_HISTORY_SIZE - 1 :]
    corrections = [
        (b.weights - a.weights, b.gradient - a.gradient)
        for a, b in zip(recent, recent[1:])
    ]
    corrections = [(s, y) for s, y in corrections if s @ y > 0]
    direction, alphas = -states[-1].gradient, []
    for s, y in reversed(corrections):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    direction = direction / np.maximum(states[-1].curvature + penalties, _EPSILON)
    for s, y in corrections:
        direction = direction + (alphas.pop() - y @ direction / (s @ y)) * s
    return direction


def fit_anchored(
    training: TrainingSet,
    prior_model: LogisticModel,
    penalty: float | np.ndarray,
    intercept_penalty: float = 0.0,
    tolerance: float = 1e-6,
    max_passes: int = 300,
) -> AnchoredFit:
    """Minimise mean log loss + sum(``penalty``/2 * (coefficient - its value in ``prior_model``)^2).

    ``penalty`` is a scalar or one value per term, and ``training`` must use ``prior_model``'s
    vocabulary. The fit converges when the next step's expected improvement is below ``tolerance``,
    and raises ``NotConvergedError`` if that takes more than ``max_passes``. Terms that occur in no
    post keep their coefficient exactly.
    """
    prior_weights = np.append(prior_model.coefficients, prior_model.intercept)
    penalties = np.append(
        np.broadcast_to(penalty, len(prior_model.coefficients)), intercept_penalty
    )
    states = [_evaluate_objective(training, prior_weights, prior_weights, penalties)]
    step_size = 1.0
    for _ in range(max_passes):
        current = states[-1]
        direction = _compute_lbfgs_direction(states, penalties)
        slope = current.gradient @ direction
        # Take one step even with a loose tolerance, or a stream of small batches would learn nothing.
        if -slope / 2 < (tolerance if len(states) > 1 else _EPSILON):
            break
        trial = _evaluate_objective(
            training, current.weights + step_size * direction, prior_weights, penalties
        )
        if (
            trial.objective
            <= current.objective + _SUFFICIENT_DECREASE * step_size * slope
        ):
            states.append(trial)
            step_size = 1.0
        else:
            step_size /= 2
    else:
        raise NotConvergedError(f"No minimum was reached in {max_passes} passes")
    best = states[-1]
    history = tuple(state.objective for state in states)
    model = LogisticModel(
        prior_model.vocabulary, best.weights[:-1], float(best.weights[-1]), history
    )
    return AnchoredFit(model, best.posts, best.curvature)


def fine_tune_model(
    base_model: JoinedLogisticModel, corpus: DataFrame, penalty: float
) -> JoinedLogisticModel:
    """Adapt a model of any size to labelled posts, with a free intercept.

    Only the terms that the posts hold are fitted; the others are carried through as a table. Its
    rows also say in how many ``posts`` a term occurs, and what its ``old_coefficient`` was.
    """
    corpus_terms = term_statistics(
        tokenize(corpus, token_chars=base_model.settings.token_chars)
    )
    active_terms = base_model.terms.join(corpus_terms, "token", "left_semi")
    active_terms = collect_bounded(
        active_terms, MAX_BROADCAST_TERMS, "The terms in use"
    ).sort_by("term_index")
    # With no terms, use a space (never a real token) as a placeholder so the intercept is fitted.
    tokens, idf, weights = (
        active_terms[name].to_pylist() for name in ("token", "idf", "coefficient")
    )
    vocabulary = Vocabulary(
        tokens or [" "], np.array(idf or [0.0]), base_model.settings
    )
    prior_model = LogisticModel(
        vocabulary, np.array(weights or [0.0]), base_model.intercept
    )
    with training_set(corpus, vocabulary) as training:
        model, post_counts, _ = fit_anchored(training, prior_model, penalty)
    fitted_terms = vocabulary.table(
        corpus.sparkSession, posts=post_counts[:-1], fitted=model.coefficients
    )
    terms = base_model.terms.join(
        fitted_terms.drop("term_index", "idf"), "token", "left"
    ).select(
        "token",
        "term_index",
        "idf",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.col("coefficient").alias("old_coefficient"),
        F.coalesce("fitted", "coefficient").alias("coefficient"),
    )
    return JoinedLogisticModel(terms, model.intercept, base_model.settings)
