"""Test jobs on a small synthetic dataset against hand-computed results.

The saved logistic model has per-occurrence weights of 2 for "good", -3 for "bad" and 0.25 for
"day", and an intercept of -0.5. The saved forest predicts 1 for posts containing "good".
"""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.awkward_tables import START_TIME, write_rows
from tests.helpers import assert_same_rows, rows_of
from wordsway.execution import create_local_df
from wordsway.models.logistic import LogisticModel
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators import diagnostics, influence
from wordsway.plans import features, runs, saved_forest, saved_logistic

# (row ID, target, text, margin). Rows 1, 5 and 6 are held out.
POSTS = [
    (1, "4", "not good\ngood", 3.5),
    (2, "4", "good day", 1.75),
    (3, "0", "bad day", -3.25),
    (4, "0", "not good day", 1.75),
    (5, "0", "grey day", -0.25),
    (6, "4", "bad good" + " day" * 7, 0.25),
    (7, "4", "good bad day", -1.25),
    (9, "4", "day day مرحبا", 0.0),
]
# (run ID, row ID, label, prediction, probability)
LOG = [
    *[
        (1, 1, 1, 1, 0.9),
        (1, 2, 1, 0, 0.3),
        (1, 3, 0, 0, 0.3),
        (1, 4, 0, 0, 0.1),
        (1, 5, 1, 1, 1),
    ],
    *[(2, 1, 1, 0, 0.4), (2, 2, 1, 1, 0.6), (2, 3, 0, 1, 0.6), (2, 3, 0, 1, 0.6)],
]
DAY = timedelta(days=1)
# (post ID, revision, author, post timestamp, text)
FEED = [
    (1, 1, "a", START_TIME, "stale"),
    (1, 2, "a", START_TIME, "Fresh fresh"),
    *[
        (post_id, 1, user, START_TIME, "fresh")
        for post_id, user in [(2, "a"), (3, "A"), (3, "A")]
    ],
    *[
        (4, 1, None, None, "fresh"),
        (5, 1, "b", START_TIME, "fresh"),
        (6, 1, "b", START_TIME, ""),
    ],
    *[(7, 1, "c", START_TIME + DAY, "grey"), (8, 1, "c", START_TIME + 2 * DAY, "?!")],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "tweets": [
            (row, target, None, None, None, "u", text) for row, target, text, _ in POSTS
        ],
        "tweet_feed": [(*record[:4], START_TIME, record[4]) for record in FEED],
        "stop_words": [("english", "NOT")],
        "saved_models": [("current", -0.5, START_TIME)],
        "saved_terms": [
            ("current", 0, "good", 1, 2),
            ("current", 1, "bad", 2, -1.5),
            ("current", 2, "day", 1, 0.25),
        ],
        "saved_tree_nodes": [
            (0, 1, "good", 0.5, 4, 4),
            (0, 2, None, None, 3, 1),
            (0, 3, None, None, 1, 3),
        ],
        "prediction_log": [(*record, START_TIME) for record in LOG],
        "scoring_runs": [(1, "First", START_TIME, 1.5, None)],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_rows(path, name, rows)
    return str(path)


def single_item_drift(prob: float) -> float:
    """Return the Jensen-Shannon divergence between a point mass and another distribution.

    ``prob`` is the probability that the other distribution assigns to the same item.
    """
    point_mass_kl = math.log2(2 / (1 + prob))
    return (point_mass_kl + prob * math.log2(2 * prob / (1 + prob)) + 1 - prob) / 2


# Maps each job to a filter condition and the rows expected to match it.
EXPECTED = {
    saved_logistic.score_saved_logistic: ("row_id = 9", [(9, 1, 0.0, 0.5, 0.0)]),
    saved_logistic.confident_errors: (
        "true",
        [
            ("false_positive", 1, 4, "not good day", 1.75, "good"),
            ("false_negative", 1, 7, "good bad day", -1.25, "bad"),
            ("false_negative", 2, 9, "day day مرحبا", 0.0, None),
        ],
    ),
    saved_logistic.explanation_fidelity: (
        "top_k IN (1, 2, 3, 10)",
        [
            (1, 8, 7, 17.75 / 24.5),
            (2, 8, 7, 22.5 / 24.5),
            (3, 8, 8, 1.0),
            (10, 8, 8, 1.0),
        ],
    ),
    saved_logistic.explanation_preview: (
        "true",
        [
            (1, "not good good", 1, ["good"], []),
            (3, "bad day", 0, ["day"], ["bad"]),
            (5, "grey day", 0, ["day"], []),
            (6, "bad good" + " day" * 7, 1, ["good", "day"], ["bad"]),
            (7, "good bad day", 0, ["good", "day"], ["bad"]),
        ],
    ),
    saved_logistic.accuracy_by_text_slice: (
        "true",
        [
            ("all", 8, 1, 2, 5 / 8),
            ("negation", 2, 1, 0, 0.5),
            ("arabic", 1, 0, 1, 0.0),
            ("no_known_tokens", 0, 0, 0, None),
            ("over_ten_known_tokens", 0, 0, 0, None),
        ],
    ),
    saved_logistic.feed_drift_report: (
        "true",
        [
            (date(2024, 6, 1), 4, 1.0, single_item_drift(1 / 8)),
            (date(2024, 6, 2), 1, single_item_drift(1 / 27), single_item_drift(1 / 8)),
            (date(2024, 6, 3), 1, None, single_item_drift(1 / 8)),
        ],
    ),
    saved_forest.logistic_forest_agreement: (
        "n > 0",
        [(1, 1, 1, 3), (0, 0, 0, 2), (0, 1, 1, 1), (1, 0, 1, 1), (1, 0, 0, 1)],
    ),
    features.term_class_association: (
        "true",
        [
            ("day", 4, 3, math.log(25 / 28), 72 / 105),
            ("good", 4, 1, math.log(25 / 14), 392 / 225),
        ],
    ),
    features.vocabulary_coverage: ("size_limit = 100", [(100, 1, 13, 8, 8 / 13, 1)]),
    features.unknown_feed_terms: ("true", [("fresh", 5, 6, 3, START_TIME)]),
    runs.threshold_sweep: (
        "run_id = 1 AND threshold_pct IN (9, 10, 30, 100)",
        [
            (1, 9, 3, 2, 0, 0, 0.6, False),
            (1, 10, 3, 1, 0, 1, 0.8, True),
            (1, 30, 2, 0, 1, 2, 0.8, False),
            (1, 100, 0, 0, 3, 2, 0.4, False),
        ],
    ),
    runs.calibration_bins: (
        "run_id = 1",
        [
            (1, 1, 1, 0.1, 0.0, 0.01),
            (1, 3, 2, 0.3, 0.5, 0.29),
            (1, 9, 2, 0.95, 1.0, 0.005),
        ],
    ),
    runs.paired_run_comparison: ("true", [(1, 2, 3, 0, 2, 1, 0, 1 / 3)]),
    runs.per_class_metrics: (
        "true",
        [(1, 0, 2, 3, 2, 2 / 3, 1.0, 0.8), (1, 1, 3, 2, 2, 1.0, 2 / 3, 0.8)],
    ),
    runs.comparison_series: (
        "true",
        [
            (1, "accuracy", "metrics", "First", 0.8),
            (1, "precision", "metrics", "First", 13 / 15),
            (1, "recall", "metrics", "First", 0.8),
            (1, "f1", "metrics", "First", 0.8),
            (1, "train_seconds", "timing", "First", 1.5),
            (1, "predict_seconds", "timing", "First", None),
        ],
    ),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(spark, folder, job):
    condition, rows = EXPECTED[job]
    result = job(spark, folder).filter(condition)
    assert_same_rows(
        rows_of(result), [dict(zip(result.columns, row, strict=True)) for row in rows]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_equal_totals_tie_regardless_of_term_distribution(spark, partitions):
    # In floating point, summing 0.1 ten times gives just under 1, whereas 10 * 0.1 is exactly 1.
    model = LogisticModel(
        Vocabulary(["spread", "heaped"], np.ones(2)), np.full(2, 0.1), 0.0
    )
    rows = [("u", 0.0, text) for text in [*["spread"] * 10, "heaped " * 10]]
    posts = create_local_df(spark, rows, "user_name string, label double, text string")
    posts = posts.repartition(partitions)
    rankings = [
        influence.term_influence(posts, model),
        influence.strongest_terms_by_period(posts, model, "user_name"),
        diagnostics.most_misleading_terms(posts, model),
    ]
    assert [ranked_df.filter("rank = 1").first().token for ranked_df in rankings] == [
        "spread"
    ] * 3
    assert influence.sentiment_by_author(posts, model).first().top_token == "spread"
