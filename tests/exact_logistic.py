"""Dense, single-machine reference logistic regression with far tighter tolerances than the jobs."""

from collections import Counter

import numpy as np


def build_design_matrix(
    posts: list[dict], idf: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the TF-IDF feature matrix, with a trailing intercept column, and the labels."""
    token_to_index = {token: index for index, token in enumerate(idf)}
    features = np.zeros((len(posts), len(idf) + 1))
    features[:, -1] = 1
    for row, post in enumerate(posts):
        for token, count in Counter(post["tokens"]).items():
            if token in idf:
                features[row, token_to_index[token]] = count * idf[token]
    return features, np.array([post.get("label", 0.0) for post in posts])


def mean_loss(features, labels, weights) -> float:
    margins = features @ weights
    return float(np.mean(np.logaddexp(0, margins) - labels * margins))


def objective(features, labels, weights, l1: float) -> float:
    return mean_loss(features, labels, weights) + l1 * np.abs(weights[:-1]).sum()


def minimise(features, labels, l1=0.0, num_iterations=3_000) -> np.ndarray:
    """Minimise the L1-regularised log loss with accelerated proximal gradient descent."""
    step_size = 4 * len(labels) / np.linalg.norm(features, 2) ** 2
    weights = lookahead = np.zeros(features.shape[1])
    for iteration in range(num_iterations):
        residuals = np.exp(-np.logaddexp(0, -(features @ lookahead))) - labels
        updated = lookahead - step_size * (residuals @ features) / len(labels)
        updated[:-1] = np.sign(updated[:-1]) * np.maximum(
            np.abs(updated[:-1]) - step_size * l1, 0
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def optimality_gap(features, labels, weights, l2: float, prior_weights=0.0) -> float:
    """Return the ridge objective at ``weights`` minus its minimum, found by damped Newton steps."""
    penalties = np.append(np.full(len(weights) - 1, l2), 0)
    prior = np.append(np.broadcast_to(prior_weights, len(weights) - 1), 0)

    def ridge_objective(candidate) -> float:
        return (
            mean_loss(features, labels, candidate)
            + penalties @ (candidate - prior) ** 2 / 2
        )

    best_weights = weights
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -(features @ best_weights)))
        gradient = (probs - labels) @ features / len(labels) + penalties * (
            best_weights - prior
        )
        if np.linalg.norm(gradient) < 1e-5:
            return ridge_objective(weights) - ridge_objective(best_weights)
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        best_weights = min(
            (best_weights - step / 2**halvings for halvings in range(20)),
            key=ridge_objective,
        )
    raise AssertionError("Newton's method did not converge")
