"""Tests for random forest training and feature attribution against brute force and Spark ML."""

import math
import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    reference_corpus,
    reference_tokens,
    rows_of,
    read_table_rows,
)
from wordsway.execution import create_local_df
from wordsway.models import forest_training, split_counts
from wordsway.models.forest import ForestModel
from wordsway.models.forest_training import ForestTrainer
from wordsway.models.store import load_forest, save_model
from wordsway.models.training import fit_text_classifier, training_set
from wordsway.models.tree_arrays import (
    InvertedIndex,
    SparseFeatures,
    TreeTraverser,
    BatchSlicer,
    bootstrap_copies,
)
from wordsway.models.tree_layout import LEAF, TreeLayout
from wordsway.models.vocabulary import Vocabulary
from wordsway.operators.evaluation import evaluate
from wordsway.operators.importance import forest_importances
from wordsway.operators.influence import removal_impact
from wordsway.operators.terms import TextSettings
from wordsway.plans import inputs, saved_forest, training

POSTS_SCHEMA = "row_id bigint, text string, label double"
NODE_COLUMNS = ["tree_no", "node_no", "token", "threshold", "neg_rows", "pos_rows"]


def predict_tree(nodes: dict, tree_no: int, features: dict) -> float:
    node_no = 1
    while (node := nodes[tree_no, node_no])["token"] is not None:
        node_no = 2 * node_no + (features.get(node["token"], 0) > node["threshold"])
    return node["pos_rows"] / (node["neg_rows"] + node["pos_rows"])


def brute_force_shapley(nodes: dict, features: dict) -> Counter:
    """Compute exact Shapley values by enumerating token subsets for each tree.

    Shapley values are additive across trees, so each tree only needs the tokens it splits on.
    """
    split_tokens = {tree_no: set() for tree_no, _ in nodes}
    for (tree_no, _), node in nodes.items():
        if node["token"] in features:
            split_tokens[tree_no].add(node["token"])
    shapley_values = Counter()
    for tree_no, tokens in split_tokens.items():
        for token in tokens:
            for size in range(len(tokens)):
                weight = 1 / (
                    len(tokens) * math.comb(len(tokens) - 1, size) * len(split_tokens)
                )
                for subset in combinations(tokens - {token}, size):
                    before = {other: features[other] for other in subset}
                    after = {**before, token: features[token]}
                    shapley_values[token] += weight * (
                        predict_tree(nodes, tree_no, after)
                        - predict_tree(nodes, tree_no, before)
                    )
    return shapley_values


def test_shapley_values_are_exact(spark, awkward_data):
    nodes = {
        (n["tree_no"], n["node_no"]): n
        for n in read_table_rows(awkward_data, "saved_tree_nodes")
    }
    terms = read_table_rows(awkward_data, "saved_terms")
    idf = {
        term["token"]: term["idf"] for term in terms if term["model_name"] == "current"
    }
    expected = []
    for post in read_table_rows(awkward_data, "tweets"):
        counts = Counter(reference_tokens(post["text"]))
        tfidf = {
            token: counts[token] * idf[token] for token in counts.keys() & idf.keys()
        }
        expected += [
            {"row_id": post["row_id"], "token": token, "shapley_value": float(value)}
            for token, value in brute_force_shapley(nodes, tfidf).items()
        ]
    explanations = saved_forest.forest_shapley_explanations(spark, awkward_data)
    assert_same_rows(rows_of(explanations), expected)


@pytest.mark.parametrize("seed", range(10))
def test_shapley_values_are_exact_with_repeated_splits_on_same_term(seed):
    rng = random.Random(seed)
    nodes = {}
    pending = [(tree_no, 1) for tree_no in range(3)]
    while pending:
        tree_no, node_no = pending.pop()
        term = rng.randrange(5) if node_no < 64 and rng.random() < 0.85 else None
        threshold = rng.choice([-1, 0.5, 0.5, 1.5, 2.5])
        counts = rng.sample(range(9), 2)
        nodes[tree_no, node_no] = dict(
            zip(NODE_COLUMNS, [tree_no, node_no, term, threshold, *counts])
        )
        pending += [
            (tree_no, 2 * node_no + side) for side in (0, 1) if term is not None
        ]
    node_table = pd.DataFrame(nodes.values())
    traverser = TreeLayout(
        node_table.assign(term=node_table["token"].fillna(LEAF)), 5
    ).router()

    terms = [sorted(rng.sample(range(5), size)) for size in range(6)]
    posts = [
        {term: float(rng.randrange(4)) for term in post_terms} for post_terms in terms
    ]
    vectors = pa.array(
        [{"indices": list(post), "values": list(post.values())} for post in posts]
    )
    expected = [
        brute_force_shapley(nodes, post)[term] for post in posts for term in post
    ]
    assert traverser.shapley_values(SparseFeatures.of(vectors))[
        "shapley_value"
    ] == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(5))
def test_scoring_visits_only_nodes_on_decision_path(seed, monkeypatch):
    rng = random.Random(seed)
    nodes = {}
    pending = [(tree_no, 1) for tree_no in range(3)]
    while pending:
        tree_no, node_no = pending.pop()
        term = (
            rng.randrange(5)
            if node_no < 8 or node_no < 2**8 and rng.random() < 0.85
            else None
        )
        threshold = rng.choice([-1, 0.5, 0.5, 1.5, 2.5])
        counts = rng.sample(range(99), 2)
        nodes[tree_no, node_no] = dict(
            zip(NODE_COLUMNS, [tree_no, node_no, term, threshold, *counts])
        )
        pending += [
            (tree_no, 2 * node_no + side) for side in (0, 1) if term is not None
        ]
    node_table = pd.DataFrame(nodes.values())
    traverser = TreeLayout(
        node_table.assign(term=node_table["token"].fillna(LEAF)), 5
    ).router()
    terms = [sorted(rng.sample(range(5), i % 6)) for i in range(60)]
    posts = [
        {term: float(rng.randrange(4)) for term in post_terms} for post_terms in terms
    ]
    vectors = pa.array(
        [{"indices": list(post), "values": list(post.values())} for post in posts]
    )

    visited, original_join = [], InvertedIndex.join
    monkeypatch.setattr(
        InvertedIndex,
        "join",
        lambda *args: visited.extend(original_join(*args)[1]) or original_join(*args),
    )
    probabilities = traverser.share[traverser.leaves(SparseFeatures.of(vectors))]
    assert probabilities.tolist() == [
        [predict_tree(nodes, tree_no, post) for tree_no in range(3)] for post in posts
    ]
    assert len(visited) <= len(posts) * 3 * 8


def test_shapley_values_sum_to_difference_from_empty_text_baseline(spark, medium_data):
    empty_text = create_local_df(spark, [("",)], "text string")
    baseline = load_forest(spark, medium_data).score(empty_text).first().probability
    explanations = saved_forest.forest_shapley_explanations(spark, medium_data)
    sums = explanations.groupBy("row_id").agg(F.sum("shapley_value").alias("explained"))
    posts = saved_forest.score_saved_forest(spark, medium_data).join(
        sums, "row_id", "left"
    )
    abs_error = F.abs(F.col("probability") - baseline - F.zeroifnull("explained"))
    assert posts.agg(F.max(abs_error)).first()[0] < 1e-12


def make_forest_model(nodes: list[tuple]) -> ForestModel:
    vocabulary = Vocabulary(["good", "bad"], np.ones(2))
    return ForestModel(vocabulary, pd.DataFrame(nodes, columns=NODE_COLUMNS))


def test_nodes_below_leaf_are_ignored_and_null_threshold_goes_right(spark):
    pruned_tree = [
        (0, 1, None, 0.5, 3, 1),
        (0, 2, "bad", 0.5, 3, 0),
        (0, 3, None, None, 0, 1),
    ]
    null_threshold_tree = [
        (1, 1, "good", None, 2, 1),
        (1, 2, None, None, 1, 0),
        (1, 3, None, None, 1, 1),
    ]
    forest = make_forest_model(pruned_tree + null_threshold_tree)
    posts = create_local_df(spark, [("good bad",), (None,)], "text string")
    assert [row.probability for row in forest.score(posts).collect()] == [0.375, 0.375]
    assert [row[:2] for row in forest.path_credits(posts).collect()] == [
        ("bad", 0),
        ("good", 1),
    ]
    assert forest.shapley_values(posts).collect() == [("bad", 0.0), ("good", 0.0)]


def test_term_removal_flips_prediction_at_exact_decision_threshold(spark):
    nodes = []
    for tree_no, (neg, pos) in enumerate([(7, 6), (9, 9), (3, 9)]):
        nodes += [
            (tree_no, 1, "good", 0.5, neg + 1, pos + 1),
            (tree_no, 2, None, None, 1, 1),
        ]
        nodes += [(tree_no, 3, None, None, neg, pos)]
    forest = make_forest_model(nodes)
    posts = create_local_df(spark, [(1, "good", 1.0)], POSTS_SCHEMA)
    impact = removal_impact(forest.removals(posts, "label"), forest.node_table(spark))
    assert impact.collect() == [("good", 1, 1, 1)]


def test_root_only_forest_predicts_constant_probability(spark):
    forest = make_forest_model([(0, 1, None, None, 1, 1)])
    posts = create_local_df(spark, ["a"], "text string")
    assert forest.score(posts).select("probability", "prediction").first() == (0.5, 0.0)
    for explain in (forest.path_credits, forest.removals, forest.shapley_values):
        assert explain(posts).collect() == []


def test_tree_with_missing_child_is_rejected(spark):
    forest = make_forest_model([(0, 1, "good", 0.5, 1, 1), (0, 2, None, None, 1, 0)])
    with pytest.raises(ValueError, match="lacks"):
        forest.score(create_local_df(spark, ["a"], "text string"))


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['wordsway'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps((TreeTraverser, BatchSlicer, bootstrap_copies))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


@pytest.fixture(scope="module")
def noisy_posts(spark):
    rng, rows = random.Random(3), []
    for row_id in range(300):
        words = rng.choices("good bad day tea rain sun".split(), k=rng.randrange(7))
        sentiment = words.count("good") - words.count("bad") + rng.gauss(0, 1)
        rows.append((row_id, " ".join(["everywhere", *words]), float(sentiment > 0)))
    return create_local_df(spark, rows, POSTS_SCHEMA)


def test_nodes_have_correct_class_counts_and_best_split(noisy_posts):
    trainer = ForestTrainer(trees=3, max_depth=4, terms_per_node=99)
    with training_set(noisy_posts, TextSettings()) as features:
        forest = trainer.fit(features)
        seeded_hash = F.xxhash64("key_hash", F.lit(trainer.seed))
        hashes, labels, vectors = zip(
            *features.rows.select(seeded_hash, "label", "tfidf").collect()
        )
    tfidf, labels = np.array([vector.toArray() for vector in vectors]), np.array(labels)
    nodes = forest.nodes.set_index(["tree_no", "node_no"])

    def impurity(weights):
        return 2 * (weights @ labels) * (weights @ (1 - labels)) / max(weights.sum(), 1)

    def gain(weights, left_mask):
        return (
            impurity(weights)
            - impurity(weights * left_mask)
            - impurity(weights * ~left_mask)
        )

    def check_subtree(tree_no: int, node_no: int, weights: np.ndarray) -> None:
        node = nodes.loc[tree_no, node_no]
        assert (node.neg_rows, node.pos_rows) == (
            weights @ (1 - labels),
            weights @ labels,
        )
        best_gain = max(
            gain(weights, column <= threshold)
            for column in tfidf.T
            for threshold in set(column)
        )
        if node.token is None:
            assert node_no >= 2**trainer.max_depth or best_gain < 1e-9
            return
        left_mask = (
            tfidf[:, forest.vocabulary.tokens.index(node.token)] <= node.threshold
        )
        assert gain(weights, left_mask) == pytest.approx(best_gain)
        check_subtree(tree_no, 2 * node_no, weights * left_mask)
        check_subtree(tree_no, 2 * node_no + 1, weights * ~left_mask)

    for tree_no in range(trainer.trees):
        check_subtree(
            tree_no, 1, bootstrap_copies(np.array(hashes), np.array([tree_no]))
        )


def test_bootstrap_draws_are_poisson_and_independent_between_trees():
    draws = bootstrap_copies(np.arange(-100_000, 100_000)[:, None], np.arange(4))
    assert draws.mean(axis=0) == pytest.approx(1, abs=0.01)
    assert (draws == 0).mean(axis=0) == pytest.approx(math.exp(-1), abs=0.005)
    assert np.corrcoef(draws.T) == pytest.approx(np.eye(4), abs=0.02)


def test_forest_is_independent_of_partitioning_and_pass_count(noisy_posts, monkeypatch):
    def fit_sorted_nodes(posts):
        nodes = fit_text_classifier(posts, ForestTrainer(trees=4, max_depth=3)).nodes
        return nodes.sort_values(["tree_no", "node_no"], ignore_index=True)

    single_partition_nodes = fit_sorted_nodes(noisy_posts.repartition(1))
    monkeypatch.setattr(forest_training, "_FEATURES_PER_TASK", 10)
    monkeypatch.setattr(forest_training, "_CANDIDATES_PER_PASS", 20)
    pd.testing.assert_frame_equal(
        fit_sorted_nodes(noisy_posts.repartition(5)), single_partition_nodes
    )


def test_forest_is_independent_of_block_and_node_group_sizes(noisy_posts, monkeypatch):
    trainer = ForestTrainer(trees=3, max_depth=4)
    with training_set(noisy_posts, TextSettings()) as features:
        expected = trainer.fit(features)
        monkeypatch.setattr(forest_training, "NODES_PER_GROUP", 3)
        monkeypatch.setattr(split_counts, "_BITS_PER_PART", 200)
        pd.testing.assert_frame_equal(trainer.fit(features).nodes, expected.nodes)


def test_unpersisting_features_during_training_does_not_change_forest(noisy_posts):
    trainer = ForestTrainer(trees=4, max_depth=2)
    with training_set(noisy_posts, TextSettings()) as features:
        expected = trainer.fit(features)
        for forest in trainer.grow(features):
            features.rows.unpersist(blocking=True)
    pd.testing.assert_frame_equal(forest.nodes, expected.nodes)


def test_forest_learns_synthetic_signal_and_scores_match_after_reload(spark, tmp_path):
    rows = [
        (n, f"{['bad', 'good'][n % 2]} day {['tea', 'rain'][n // 2 % 2]}", float(n % 2))
        for n in range(40)
    ]
    posts = create_local_df(spark, rows, POSTS_SCHEMA)
    forest = fit_text_classifier(posts, ForestTrainer())
    assert evaluate(forest.score(posts)).first().accuracy == 1
    importances_df = forest_importances(
        forest.node_table(spark), forest.vocabulary.table(spark)
    )
    importances = Counter(dict(importances_df.collect()))
    assert {token for token, _ in importances.most_common(2)} == {"good", "bad"}
    assert importances.total() == pytest.approx(1) and importances["day"] == 0
    save_model(spark, forest, str(tmp_path))
    assert (
        load_forest(spark, str(tmp_path)).score(posts).collect()
        == forest.score(posts).collect()
    )


def test_heldout_accuracy_matches_spark_ml(spark, medium_data):
    train, heldout = inputs.train_and_heldout(spark, medium_data)
    spark_ml_forest = RandomForestClassifier(
        featuresCol="tfidf", numTrees=100, maxDepth=10, seed=1
    )
    with training_set(train, TextSettings()) as features:
        vectors = features.vocabulary.vectorize(features.vocabulary.tokenize(heldout))
        expected = evaluate(
            spark_ml_forest.fit(features.rows).transform(vectors)
        ).first()
    actual = evaluate(training.forest_heldout_predictions(spark, medium_data)).first()
    assert actual.n == expected.n
    assert (
        actual.accuracy == pytest.approx(expected.accuracy, abs=0.03)
        and actual.accuracy > 0.75
    )


def test_top_terms_report_includes_label_correlated_terms(spark, medium_data):
    net_counts = Counter()
    for post in reference_corpus(medium_data):
        net_counts.update(dict.fromkeys(post["tokens"], 1 if post["label"] else -1))
    predictive_terms = sorted(net_counts, key=lambda token: -abs(net_counts[token]))[:5]
    report = (
        training.forest_top_terms_report(spark, medium_data).orderBy("rank").collect()
    )
    assert [row.rank for row in report] == list(range(1, 51))
    assert set(predictive_terms) <= {row.token for row in report[:20]}
