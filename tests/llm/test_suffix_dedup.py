"""Tests for deep-shallow sorting and substring deduplication against reference implementations."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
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
from wordsway.llm import queries
from wordsway.llm.deep_shallow import deep_shallow_sort
from wordsway.llm.suffix_dedup import remove_duplicate_substrings


def reference_suffix_dedup(rows, length=200) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        t[offset : offset + length]
        for t in texts
        for offset in range(len(t) - length + 1)
    )
    result = []
    for row, text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = True
        spans = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask.tobytes())
        ]
        result.append(
            (row[0], spans, np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes())
        )
    return sort_rows(result)


def run_suffix_dedup(docs, *args) -> list[tuple]:
    rows = remove_duplicate_substrings(docs, *args).collect()
    return sort_rows(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    )


BYTE_FRAGMENTS = st.sampled_from(
    [b"aaaaaaa", b"aaaaaab", b"\0\0\0\0\0\0\0", b"\xffaaaaaa"]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(BYTE_FRAGMENTS, min_size=4, max_size=4).map(b"".join)),
    st.integers(0, 32),
)
def test_deep_shallow_sort_matches_builtin_sort(strings, shallow_bytes):
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 28)
    order, lcp_lengths = deep_shallow_sort(matrix, shallow_bytes)
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected and len(set(order)) == len(strings)
    assert lcp_lengths.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_report_matches_brute_force(spark, small_data):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_data, "documents")
    ]
    expected = []
    for doc_id, spans, deduplicated in reference_suffix_dedup(rows):
        removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                doc_id,
                removed_bytes + len(deduplicated),
                removed_bytes,
                len(spans),
                digest,
            )
        )
    assert collect_sorted_tuples(queries.suffix_dedup(spark, small_data)) == sort_rows(
        expected
    )


def test_handles_edge_cases_length_boundaries_and_periodic_text(spark):
    digits = "".join(Random(0).choices("0123456789", k=1_000))
    cross_segment_text = (
        edge_case_rows()[9][1].encode()[65_400:65_900].decode(errors="ignore")
    )
    texts = [
        *(
            f"a{digits[:200]}b",
            f"c{digits[:200]}d",
            f"e{digits[200:399]}f",
            f"g{digits[200:399]}h",
        ),
        *(digits[400:500], digits[500:600], digits[400:600]),
        *(f"{digits[600:850]}é", f"{digits[600:850]}è"),
        *(
            "x" * 200,
            "y" * 201,
            "z" * 150_000,
            "one two " * 26,
            f"{prose(1)} {'la ' * 500} end",
        ),
        *(f"{prose(2)} | {prose(3)} | {prose(2)}", cross_segment_text),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert run_suffix_dedup(
        with_conflicting_columns(documents(spark, rows))
    ) == reference_suffix_dedup(rows)


@pytest.mark.parametrize("length", [12, 200])
def test_splitting_frequent_anchors_preserves_results(spark, length):
    rng = Random(length)
    passages = [prose(0, 60), prose(1, 29), "ab" * 9]

    def make_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    rows = [(n, make_noise() + rng.choice(passages) + make_noise()) for n in range(300)]
    with many_tasks(spark, 3):
        assert run_suffix_dedup(
            documents(spark, rows), length, (8, 8)
        ) == reference_suffix_dedup(rows, length)


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
