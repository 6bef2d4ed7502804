"""Tests for model publishing and promotion, using synthetic posts."""

import numpy as np
import pytest

from tests.helpers import reference_corpus
from wordsway.execution import create_local_df
from wordsway.models.logistic import LogisticModel
from wordsway.models.releases import ModelRegistry
from wordsway.models.store import load_forest
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.evaluation import evaluate
from wordsway.plans import inputs, training


def make_logistic_model(good_weight: float, bad_weight: float) -> LogisticModel:
    return LogisticModel(
        Vocabulary(["good", "bad"], np.ones(2)),
        np.array([good_weight, bad_weight]),
        0.0,
    )


def test_registry_promotes_only_complete_and_strictly_better_models(spark, tmp_path):
    rows = [
        ("good", 1.0),
        ("good", 1.0),
        ("bad", 0.0),
        ("bad", 0.0),
        ("bad", 1.0),
        ("?", 0.0),
    ]
    heldout_df = create_local_df(spark, rows, "text string, label double")
    registry = ModelRegistry(spark, str(tmp_path))
    for name, weights in {
        "old": (1.0, 1.0),
        "same": (2.0, 2.0),
        "new": (1.0, -1.0),
    }.items():
        registry.add(name, make_logistic_model(*weights))
    registry.put_into_service("old")
    with pytest.raises(Exception, match="absent"):
        registry.put_into_service("absent")
    with pytest.raises(FileExistsError):
        registry.add("old", make_logistic_model(0.0, 0.0))

    tie_report = registry.release_if_better("same", heldout_df).collect()
    assert tie_report == [("old", 6, 4, 0, True), ("same", 6, 4, 0, False)]
    promotion_report = registry.release_if_better("new", heldout_df).collect()
    assert promotion_report == [("new", 6, 5, 2, True), ("old", 6, 4, 1, False)]
    assert ModelRegistry(spark, str(tmp_path)).load().coefficients.tolist() == [1, -1]


def test_retraining_compares_both_models_on_all_heldout_posts(spark, small_data):
    candidate, current = sorted(
        training.retrain_and_release(spark, small_data).collect()
    )
    heldout_count = sum(
        not post["is_training"] for post in reference_corpus(small_data)
    )
    assert candidate.heldout_rows == current.heldout_rows == heldout_count
    assert (
        candidate.correct - candidate.only_correct
        == current.correct - current.only_correct
    )
    assert (
        candidate.in_service
        == (candidate.correct > current.correct)
        != current.in_service
    )
    assert candidate.correct > 0.55 * heldout_count


def test_published_forest_can_be_loaded_for_scoring(spark, small_data, tmp_path):
    nodes = training.train_and_publish_forest(
        spark, small_data, str(tmp_path)
    ).collect()
    counts = {node[:2]: np.array(node[4:]) for node in nodes}
    assert len({node.tree_no for node in nodes}) == 100
    for tree, node_id, *_ in (node for node in nodes if node.token is not None):
        assert all(
            counts[tree, node_id]
            == counts[tree, 2 * node_id] + counts[tree, 2 * node_id + 1]
        )
    assert all((node.token is None) == (node.threshold is None) for node in nodes)
    _, heldout_df = inputs.train_and_heldout(spark, small_data)
    assert (
        evaluate(load_forest(spark, str(tmp_path)).score(heldout_df)).first().accuracy
        > 0.55
    )
