"""Column expressions for per-term contributions to a post's logistic regression margin.

``terms`` is an array of ``(sort_key, term_index, token, tf, tfidf, contribution)``, sorted by
absolute contribution descending and then by vocabulary index. A positive contribution
supports class 1, regardless of the predicted class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_ranked_terms(
    indices: Column,
    tokens: Column,
    counts: Column,
    tfidf_values: Column,
    contributions: Column,
) -> Column:
    """Build the sorted ``terms`` array from parallel arrays."""
    return F.sort_array(
        F.arrays_zip(
            F.transform(contributions, lambda value: -F.abs(value)).alias("sort_key"),
            indices.alias("term_index"),
            tokens.alias("token"),
            counts.cast("array<int>").alias("tf"),
            tfidf_values.alias("tfidf"),
            contributions.alias("contribution"),
        )
    )


def total(values: Column, start: float = 0.0) -> Column:
    """Return ``start`` plus the sum of an array.

    The result is non-nullable. Otherwise Catalyst infers null checks from downstream expressions
    and pushes them down to the scan, where they recompute the sum and all its inputs.
    """
    initial = F.lit(float(start))
    return F.coalesce(
        F.aggregate(values, initial, lambda acc, value: acc + value), initial
    )


def sigmoid(margin: Column) -> Column:
    """Return the probability of class 1. A large negative margin gives 0, never NaN."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1.0 for a positive margin, otherwise 0.0."""
    return (margin > 0).cast("double")


def orient_to_prediction(prediction: Column, value: Column) -> Column:
    """Adjust the sign of ``value`` so that positive values support the predicted class."""
    return (2 * prediction - 1) * value


def top_contributions(terms: Column | str, k: int = 10) -> Column:
    """Return the top ``k`` terms by absolute contribution as ``(token, contribution)`` structs."""
    return F.transform(
        F.slice(terms, 1, k),
        lambda term: F.struct(
            term.token.alias("token"), term.contribution.alias("contribution")
        ),
    )


def top_tokens_by_sign(contributions: Column | str, sign: int, k: int = 5) -> Column:
    """Return the first ``k`` tokens whose contribution has the given sign, excluding zeros."""
    matching_terms = F.filter(contributions, lambda term: sign * term.contribution > 0)
    return F.slice(matching_terms["token"], 1, k)


def supporting_terms(terms: Column | str, prediction: Column) -> Column:
    """Return the terms that support the predicted class, by descending absolute contribution."""
    return F.when(
        prediction == 1, F.filter(terms, lambda term: term.contribution > 0)
    ).otherwise(F.filter(terms, lambda term: term.contribution < 0))
