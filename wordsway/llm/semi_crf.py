"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling of a text is a set of non-overlapping labelled segments. Its score is the sum of the
segment scores, which are linear in segment-level features; gaps between segments score zero.
Dynamic programming over end offsets finds the best labelling and computes the partition function.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np

FEATURE_SLOTS = 2**17


class Lattice(NamedTuple):
    """The candidate segments of a text, each with a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def _find_predecessors(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorted by end and, per segment, how many end at or before its start."""
    order = np.argsort(ends, kind="stable")
    return order, np.searchsorted(ends[order], starts, "right")


def viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> list[tuple[int, int]]:
    """Return the best labelling as ``(segment, label)`` pairs. ``scores`` has a column per label."""
    order, n_predecessors = _find_predecessors(starts, ends)
    best_scores = [0.0]
    for prev, score in zip(
        n_predecessors[order].tolist(), scores.max(axis=1)[order].tolist()
    ):
        best_scores.append(max(best_scores[-1], best_scores[prev] + score))
    path, i = [], len(order)
    while i:
        if best_scores[i] == best_scores[i - 1]:
            i -= 1
        else:
            segment = int(order[i - 1])
            path.append((segment, int(scores[segment].argmax())))
            i = n_predecessors[segment]
    return path[::-1]


def _forward(
    starts: np.ndarray, ends: np.ndarray, log_potentials: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the log forward score at each segment's start and the log partition function."""
    order, n_predecessors = _find_predecessors(starts, ends)
    log_alpha = np.zeros(len(order) + 1)
    for i, segment in enumerate(order.tolist()):
        log_alpha[i + 1] = np.logaddexp(
            log_alpha[i], log_alpha[n_predecessors[segment]] + log_potentials[segment]
        )
    return log_alpha[n_predecessors], log_alpha[-1]


def marginals(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each ``(segment, label)`` using forward-backward."""
    log_potentials = np.logaddexp.reduce(scores, axis=1)
    log_alpha, log_z = _forward(starts, ends, log_potentials)
    log_beta, _ = _forward(-ends, -starts, log_potentials)
    return np.exp(scores + (log_alpha + log_beta - log_z)[:, None])


def fit_weights(
    examples: Sequence[tuple[Lattice, Collection[tuple[int, int, int]]]],
    n_labels: int,
    epochs: int = 3,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Maximise the likelihood of each lattice's gold ``(start, end, label)`` spans with AdaGrad."""
    weights = np.zeros((FEATURE_SLOTS, n_labels))
    grad_sq_sum = np.full((FEATURE_SLOTS, n_labels), 0.1)
    for (starts, ends, features), gold_spans in list(examples) * epochs:
        errors = -marginals(starts, ends, weights[features].sum(axis=1))
        for start, end, label in gold_spans:
            errors[(starts == start) & (ends == end), label] += 1
        feature_ids, inverse = np.unique(features, return_inverse=True)
        gradient = np.zeros((len(feature_ids), n_labels))
        np.add.at(gradient, inverse.reshape(features.shape), errors[:, None])
        grad_sq_sum[feature_ids] += gradient**2
        weights[feature_ids] += (
            learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids])
        )
    return weights
