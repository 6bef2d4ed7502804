"""Model diagnostics: error analysis, explanation fidelity and model comparison."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.execution import filter_without_pushdown
from wordsway.functions.contributions import (
    predicted_class,
    supporting_terms,
    total,
    orient_to_prediction,
)
from wordsway.functions.metrics import CLASSES
from wordsway.functions.shapes import explode_records
from wordsway.functions.text import has_arabic
from wordsway.models.forest import ForestModel
from wordsway.models.logistic import AnyLogisticModel, with_total_contribution
from wordsway.operators.explanations import contribution_rows
from wordsway.operators.ranking import top_per_group

NEGATIONS = ("no", "nor", "not")


def text_slices() -> dict[str, Column]:
    """Return predicates for slices where an English bag-of-words model may underperform."""
    return {
        "all": F.lit(True),
        "negation": F.arrays_overlap("tokens", F.lit(list(NEGATIONS))),
        "arabic": has_arabic("text"),
        "no_known_tokens": F.col("known_tokens") == 0,
        "over_ten_known_tokens": F.col("known_tokens") > 10,
    }


def accuracy_by_slice(scored: DataFrame, slices: Mapping[str, Column]) -> DataFrame:
    """Compute error counts and accuracy for each slice. Slices may overlap or be empty."""
    flags = {name: f"slice_{i}" for i, name in enumerate(slices)}
    error = F.col("prediction") - F.col("label")
    flagged = scored.select(
        error.alias("miss"), *[slices[name].alias(flag) for name, flag in flags.items()]
    )
    counts = flagged.agg(
        *[
            F.struct(
                F.lit(name).alias("slice"),
                F.count_if(flag).alias("n"),
                F.count_if(F.col(flag) & (F.col("miss") > 0)).alias("false_positives"),
                F.count_if(F.col(flag) & (F.col("miss") < 0)).alias("false_negatives"),
            ).alias(flag)
            for name, flag in flags.items()
        ]
    )
    num_correct = F.col("n") - F.col("false_positives") - F.col("false_negatives")
    return counts.select(F.inline(F.array(*flags.values()))).withColumn(
        "accuracy", F.try_divide(num_correct, F.col("n"))
    )


def _get_misclassified(corpus: DataFrame, model: AnyLogisticModel) -> DataFrame:
    """Return misclassified rows with ``tokens, margin, error_kind`` but no term contributions."""
    scored = model.score(corpus).select(
        *corpus.columns, "tokens", "margin", "prediction"
    )
    kind = F.when(F.col("prediction") == 1, "false_positive").otherwise(
        "false_negative"
    )
    return filter_without_pushdown(
        scored, F.col("prediction") != F.col("label")
    ).withColumn("error_kind", kind)


def most_misleading_terms(
    corpus: DataFrame, model: AnyLogisticModel, k: int = 30
) -> DataFrame:
    """Return the ``k`` terms that contribute most to wrong predictions, per error type."""
    errors = model.score_tokens(_get_misclassified(corpus, model))
    error_contribution = orient_to_prediction(
        F.col("prediction"), F.col("contribution")
    )
    counts = (
        contribution_rows(errors, "error_kind", "prediction")
        .filter(error_contribution > 0)
        .groupBy("error_kind", "term_index", "token")
        .agg(F.count("*").alias("posts"), F.sum("tf").alias("tf"))
    )
    totals = with_total_contribution(counts, model)
    totals = totals.withColumn("wrong_push", F.abs("total_contribution"))
    return top_per_group(
        totals, ["error_kind"], [F.desc("wrong_push"), "term_index"], k
    ).select("error_kind", "rank", "token", "posts", "wrong_push")


def most_confident_errors(
    corpus: DataFrame, model: AnyLogisticModel, key: str, k: int = 100
) -> DataFrame:
    """Return the top ``k`` errors per type by absolute margin, with their top supporting token."""
    errors = _get_misclassified(corpus, model).select(
        key, "text", "margin", "error_kind"
    )
    top_errors = top_per_group(
        errors, ["error_kind"], [F.desc(F.abs("margin")), key], k
    )
    top_token = F.get(supporting_terms("terms", F.col("prediction")), 0)["token"]
    return model.score(top_errors).select(
        "error_kind", "rank", key, "text", "margin", top_token.alias("blamed_token")
    )


def compute_explanation_fidelity(
    scored: DataFrame, intercept: float, max_terms: int = 10
) -> DataFrame:
    """Measure how well the ``top_k`` terms approximate the full score, for each ``top_k``.

    ``agreeing_posts`` counts posts that get the same prediction from those terms alone, and
    ``covered_share`` is the terms' fraction of the total absolute contribution.
    """
    posts = scored.select(
        "prediction",
        F.slice("terms.contribution", 1, max_terms).alias("strongest"),
        total(F.transform("terms.contribution", lambda value: F.abs(value))).alias(
            "mass"
        ),
    )
    k_values = range(1, max_terms + 1)
    ranked = [F.coalesce(F.get("strongest", k - 1), F.lit(0.0)) for k in k_values]
    agrees = [
        predicted_class(acc + intercept) == F.col("prediction")
        for acc in accumulate(ranked)
    ]
    totals = posts.agg(
        F.count("*").alias("posts"),
        F.sum("mass").alias("mass"),
        F.array(*[F.count_if(agreement) for agreement in agrees]).alias("agreeing"),
        F.array(*[F.sum(F.abs(contribution)) for contribution in ranked]).alias(
            "mass_by_rank"
        ),
    )
    return totals.select(
        explode_records(
            {
                "top_k": k,
                "posts": F.col("posts"),
                "agreeing_posts": F.col("agreeing")[k - 1],
                "covered_share": F.try_divide(
                    total(F.slice("mass_by_rank", 1, k)), "mass"
                ),
            }
            for k in k_values
        )
    )


def compute_model_agreement(
    corpus: DataFrame, logistic: AnyLogisticModel, forest: ForestModel
) -> DataFrame:
    """Count posts by label and each model's prediction, returning all eight combinations.

    The text is tokenized once, so both models must use the same tokenization settings.
    """
    columns = ("label", "logistic_prediction", "forest_prediction")
    scored = logistic.score(corpus).withColumnRenamed(
        "prediction", "logistic_prediction"
    )
    scored = forest.score_tokens(scored).withColumnRenamed(
        "prediction", "forest_prediction"
    )
    counts = scored.groupBy(F.array(*columns).cast("array<int>").alias("case")).count()
    count_map = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("case", "count"))).alias("found")
    )
    return count_map.select(
        explode_records(
            {
                **dict(zip(columns, combination, strict=True)),
                "n": F.coalesce(
                    F.try_element_at("found", F.lit(list(combination))), F.lit(0)
                ),
            }
            for combination in product(CLASSES, repeat=len(columns))
        )
    )


def find_prediction_flips(
    posts: DataFrame,
    previous_model: AnyLogisticModel,
    current_model: AnyLogisticModel,
    key: str,
) -> DataFrame:
    """Return posts whose prediction changed, with the token that contributed most to the change.

    Every post is scored, but term contributions are computed only for those that flip. Both
    models must use the same tokenization settings.
    """

    def score_both(tokenized: DataFrame) -> DataFrame:
        previous_scores = previous_model.score_tokens(tokenized.select(key, "tokens"))
        rename_map = {
            name: f"previous_{name}" for name in ("margin", "prediction", "terms")
        }
        return current_model.score_tokens(
            previous_scores.withColumnsRenamed(rename_map)
        )

    def to_map(terms_col: str) -> Column:
        return F.map_from_arrays(
            F.col(f"{terms_col}.token"), F.col(f"{terms_col}.contribution")
        )

    def compute_delta(token: Column, before: Column, after: Column) -> Column:
        change = F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))
        sort_key = -orient_to_prediction(F.col("prediction"), change)
        return F.struct(
            sort_key.alias("against"), token.alias("token"), change.alias("change")
        )

    is_flipped = F.col("prediction") != F.col("previous_prediction")
    flips = score_both(
        filter_without_pushdown(score_both(current_model.score(posts)), is_flipped)
    )
    deltas = F.map_values(
        F.map_zip_with(to_map("previous_terms"), to_map("terms"), compute_delta)
    )
    top_delta = F.array_min(F.filter(deltas, lambda delta: delta.against < 0))
    return flips.withColumn("furthest", top_delta).select(
        key,
        "previous_margin",
        F.col("margin").alias("current_margin"),
        F.col("prediction").alias("current_prediction"),
        F.col("furthest.token").alias("driver_token"),
        F.col("furthest.change").alias("driver_change"),
    )
