"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import logging
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    many_tasks,
    edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.execution import create_local_df
from wordsway.llm import jaccard_join, queries
from wordsway.llm.components import connected_components
from wordsway.llm.jaccard_join import drop_near_duplicates, assign_similarity_clusters
from wordsway.llm.jaccard_search import JaccardSearch
from wordsway.llm.lsh_forest import LSHForest
from wordsway.llm.shingles import exact_overlaps, shingle_hashes
from wordsway.llm.staging import scratch


def shingles(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_clusters(rows) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        ]
        for left in shingle_sets
    ]
    result = []
    for row, neighbours in zip(rows, adjacency):
        component = set(neighbours)
        while (expanded := {j for i in component for j in adjacency[i]}) != component:
            component = expanded
        ids = [rows[i][0] for i in component if rows[i][0] is not None]
        result.append((row[0], min(ids, default=None), len(neighbours) - 1))
    return sort_rows(result)


def edited(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


WORDS = [
    "a",
    "b",
    "é",
    "abcdefgh",
    "abcdefghi",
    "a\0",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(WORDS), max_size=40).map("".join),
        min_size=2,
        max_size=4,
    )
)
def test_shingles_match_python_sets(texts):
    first, *others = shingle_sets = list(map(shingles, texts))
    intersection, union = exact_overlaps(
        pa.array(texts), 5, np.array([0]), np.arange(1, len(texts))
    )
    assert intersection.tolist() == [[len(first & other) for other in others]]
    assert union.tolist() == [[len(first | other) for other in others]]
    assert len(set(shingle_hashes(pa.array(texts), 5)[0])) == len(
        set.union(*shingle_sets)
    )


def test_report_matches_brute_force(spark, small_data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_data, "documents")
    ]
    assert collect_sorted_tuples(
        queries.jaccard_join(spark, small_data)
    ) == reference_clusters(rows)


def test_tiling_preserves_all_edges_in_large_clusters_and_chains(spark):
    rng = Random(0)
    chain_words = prose(1, 400).split()
    texts = [edited(prose(0, 120), rng, rng.randrange(4)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{prose(2, 60)} {prose(n, rng.randrange(5, 40))}" for n in range(100, 200)
    ]
    # An overlap of 40/50 shingles is exactly at the threshold, and 39/50 is just below it.
    texts += [prose(3, 54), prose(3, 44), prose(4, 54), prose(4, 43)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    with many_tasks(spark, 3):
        clusters_df = assign_similarity_clusters(
            documents(spark, rows), JaccardSearch(block_texts=16)
        )
        assert collect_sorted_tuples(
            clusters_df, "doc_id", "class_id", "n_links"
        ) == reference_clusters(rows)


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    rows = [(n, f"{prose(0, 60)} {prose(n, 25)}") for n in range(1, 400)]
    rows += [(400, rows[0][1] + " more"), (401, rows[1][1] + " more")]
    row_counts = []
    original_verdicts = jaccard_join._verdicts

    def verdicts_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verdicts(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verdicts", verdicts_spy)
    clusters_df = assign_similarity_clusters(
        documents(spark, rows), JaccardSearch(block_texts=16)
    )
    assert collect_sorted_tuples(
        clusters_df, "doc_id", "class_id", "n_links"
    ) == reference_clusters(rows)
    assert sum(row_counts) <= 8


def test_initial_prefix_length_depends_on_threshold():
    assert JaccardSearch().prefixes() == [5, 4, 3, 2, 1]
    assert JaccardSearch(threshold=0.95).prefixes()[0] == 8
    with pytest.raises(ValueError, match="too few trees"):
        JaccardSearch(forest=LSHForest(trees=2)).prefixes()


@pytest.mark.parametrize(("shorter", "shortened"), [(53, False), (44, True)])
def test_prefixes_are_shortened_only_when_recall_is_below_target(
    spark, caplog, shorter, shortened
):
    rows = enumerate(
        prose(seed, num_words) for seed in range(300) for num_words in (54, shorter)
    )
    search = JaccardSearch(
        link_recall=0.5, target_recall=0.82, forest=LSHForest(trees=8)
    )
    with caplog.at_level(logging.INFO, "wordsway.llm.jaccard_join"):
        matched_count = (
            assign_similarity_clusters(documents(spark, rows), search)
            .filter("n_links = 1")
            .count()
        )
    prefix_lengths = [
        record.args[0] for record in caplog.records if "Prefixes" in record.msg
    ]
    assert prefix_lengths[0] == 8 and (len(prefix_lengths) > 1) == shortened
    assert matched_count >= 0.78 * 600


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "two words"),
        (2, " two\nwords"),
        (3, "two"),
        (4, prose(9004) + " x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_tuples(
        assign_similarity_clusters(docs), "doc_id", "class_id", "n_links"
    ) == reference_clusters(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(row.doc_id for row in deduped_df.collect()) == sort_rows(
        [None, None, None, 9006, 9006, -9008, 9009, 1, 3]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(2_000, leaf) for leaf in range(1_000, 1_200)]
    with many_tasks(spark, 3), scratch(spark, "test") as materialize:
        components_df = connected_components(
            create_local_df(spark, edges, "child long, parent long"), materialize
        )
        assert collect_sorted_tuples(components_df.groupBy("component").count()) == [
            (0, 300),
            (1_000, 201),
        ]
