"""Tests for Hilbert curve properties and for nearest-neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    many_tasks,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.execution import create_local_df
from wordsway.llm import queries
from wordsway.llm.hilbert import hilbert_keys
from wordsway.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(matches_df, vectors: np.ndarray, query_stride: int) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(matches_df.collect()), 0
    query_ids = range(0, len(vectors), query_stride)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, 6)))
    for i, query_id in enumerate(query_ids):
        neighbours, similarities = (
            rows[5 * i : 5 * i + 5],
            unit_vectors @ unit_vectors[query_id],
        )
        ids = [row.vec_id for row in neighbours]
        scores = [row.score for row in neighbours]
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[1:6]))
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_report_meets_recall_target(spark, medium_data):
    rows = sorted(
        read_table_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(queries.nearest_vectors(spark, medium_data), vectors, 50) >= 0.9
    )


@pytest.mark.parametrize(("spread", "widest"), [(0.05, 0.02), (50.0, 0.5)])
def test_window_tuned_on_sample_generalizes_to_all_queries(spark, spread, widest):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((250, 32))
    vectors = centroids[rng.integers(250, size=5_000)] + spread * rng.normal(
        size=(5_000, 32)
    )
    with many_tasks(spark, 3):
        embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
        result = nearest_neighbours(
            embeddings_df, F.col("vec_id") % 5 == 0, 5, sample_size=200
        )
        assert compute_recall(result.matches, vectors, 5) >= 0.92
    assert result.window <= widest * len(vectors) and result.recall >= 0.96


def test_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0**600, 0.0]),
        (2, [2.0**-600, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(1, [0.0, 1.0]), (1, [0.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    result = nearest_neighbours(embeddings_df, F.col("vec_id") % 10 == 0, 5)
    assert collect_sorted_tuples(result.matches) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


def test_duplicate_rows_appear_once_in_top_k(spark):
    rows = [(n, [1.0, n / 10]) for n in (0, *[1] * 9, 2, 3, 4, 5)]
    result = nearest_neighbours(
        create_local_df(spark, rows, SCHEMA), F.col("vec_id") == 0, 5
    )
    assert collect_sorted_tuples(result.matches, "rank", "vec_id") == [
        (n, n) for n in range(1, 6)
    ]


def test_window_stays_small_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((100, 32))
    vectors = centroids[rng.integers(100, size=3_000)] + 0.05 * rng.normal(
        size=(3_000, 32)
    )
    vectors[::3] = rng.standard_normal(32)
    with many_tasks(spark, 3):
        embeddings_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
        result = nearest_neighbours(embeddings_df, F.col("vec_id") % 5 == 0, 5)
    assert result.window <= 60
    assert sorted(
        collect_sorted_tuples(
            result.matches.filter("query_id % 3 = 0"), "query_id", "vec_id"
        )
    ) == [
        (query_id, neighbour_id)
        for query_id in range(0, 3_000, 15)
        for neighbour_id in [
            vec_id for vec_id in range(0, 18, 3) if vec_id != query_id
        ][:5]
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_no_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_local_df(spark, rows, SCHEMA), F.lit(True), 5
        ).matches.count()
        == 0
    )
