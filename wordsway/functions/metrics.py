"""Classification metrics, mostly computed from the confusion matrix columns ``tn, fp, fn, tp``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = (0, 1)
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
METRICS = ("accuracy", "precision", "recall", "f1")
_TOTAL_COUNT_SQL = "tn + fp + fn + tp"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total_count() -> Column:
    """Return the total row count across all four confusion matrix cells."""
    return F.expr(_TOTAL_COUNT_SQL)


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    return F.expr(f"try_divide(tn + tp, {_TOTAL_COUNT_SQL})")


def _class_formulas(label: int) -> dict[str, str]:
    correct = CONFUSION_CELLS[label, label]
    support = f"({correct} + {CONFUSION_CELLS[label, 1 - label]})"
    predicted = f"({correct} + {CONFUSION_CELLS[1 - label, label]})"
    return {
        "support": support,
        "predicted": predicted,
        "correct": correct,
        "precision": f"zeroifnull(try_divide({correct}, {predicted}))",
        "recall": f"zeroifnull(try_divide({correct}, {support}))",
        "f1": f"zeroifnull(try_divide(2 * {correct}, {support} + {predicted}))",
    }


def class_metrics(label: int) -> dict[str, Column]:
    """Return one class's counts, precision, recall and F1, keyed by column name. 0/0 gives 0."""
    return {name: F.expr(formula) for name, formula in _class_formulas(label).items()}


def weighted_metrics() -> dict[str, Column]:
    """Return accuracy and support-weighted precision, recall and F1; all null for zero rows."""

    def weighted_avg(name: str) -> Column:
        terms = [
            f"{exprs['support']} * {exprs[name]}"
            for exprs in map(_class_formulas, CLASSES)
        ]
        return F.expr(f"try_divide({' + '.join(terms)}, {_TOTAL_COUNT_SQL})")

    return {
        "accuracy": accuracy(),
        "precision": weighted_avg("precision"),
        # Support-weighted recall equals accuracy because the weight cancels the denominator.
        "recall": accuracy(),
        "f1": weighted_avg("f1"),
    }


def log_loss(label_col: str, margin_col: str) -> Column:
    """Return the numerically stable per-row log loss, which is finite for any finite margin."""
    label = f"`{label_col}`"
    margin = f"`{margin_col}`"
    return F.expr(
        f"log1p(exp(-abs({margin}))) + greatest({margin}, 0) - {label} * {margin}"
    )


def gini_gain() -> Column:
    """Return a split's Gini impurity decrease, weighted by row count; null if a child is empty.

    Uses the node's ``neg_rows, pos_rows`` counts and its right child's ``right_neg, right_pos``.
    The gain is computed as a product rather than a difference of impurities, so it is exactly 0
    when both children have the same class proportions.
    """
    total = "(neg_rows + pos_rows)"
    right = "(right_neg + right_pos)"
    diff = f"try_divide(pos_rows - right_pos, {total} - {right}) - try_divide(right_pos, {right})"
    return F.expr(
        f"try_divide(2D * ({total} - {right}) * {right}, {total}) * pow({diff}, 2)"
    )
