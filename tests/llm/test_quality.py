"""Tests for quality signals against a brute-force reference, and for cutoff calibration guarantees."""

import re
from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.execution import create_local_df
from wordsway.llm import quality, queries
from wordsway.llm.quality import QualityPolicy, QualityRule

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(text: str | None) -> tuple:
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_signals_match_brute_force_on_edge_cases(spark):
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    texts = [
        "a " * 5,
        "a " * 6,
        "x\nx\n x\n\n\nx\r",
        "#*$%&|<>@",
        boundary_text,
        "a b " * 50_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), labels(spark, [])
    )
    expected = [(row[0], *reference_signals(row[1])) for row in rows]
    assert collect_sorted_tuples(result_df, "doc_id", *SIGNALS) == sort_rows(expected)
    assert result_df.filter("kept = base_failed").count() == 0


def test_report_keeps_good_documents_and_rejects_most_bad_ones(spark, medium_data):
    report_df = queries.quality_rules(spark, medium_data)
    docs = read_table_rows(medium_data, "documents")
    expected = [(doc["doc_id"], *reference_signals(doc["text"])) for doc in docs]
    assert collect_sorted_tuples(report_df, "doc_id", *SIGNALS) == sort_rows(expected)
    kept_by_doc_id = dict(
        collect_sorted_tuples(report_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    label_rows = read_table_rows(medium_data, "labels")
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id.get(row["doc_id"])) for row in label_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_binomial_cdf_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (12, 500), (650, 20_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), F.lit(0.04))
    for k, n, actual in (
        create_local_df(spark, cases, "k long, n long").select("*", cdf).collect()
    ):
        expected = Fraction(
            sum(comb(n, i) * 24 ** (n - i) for i in range(k + 1)), 25**n
        )
        assert actual == pytest.approx(float(expected), rel=1e-9)


def test_per_stratum_cutoffs_generalize_to_held_out_documents(spark):
    rng, rows, true_labels = Random(0), [], {}
    symbol_limits = {"prose": 10, None: 30, "rare": 10}
    for doc_id, lang in enumerate(["prose", None] * 1_500 + ["rare"] * 40):
        true_labels[doc_id] = int(rng.random() < 0.5)
        num_symbols = rng.randrange(symbol_limits[lang]) + (
            0 if true_labels[doc_id] else 8
        )
        rows.append((doc_id, prose(doc_id, 20) + "#" * num_symbols, lang, "web"))
    calibration_labels = {
        doc_id: label for doc_id, label in true_labels.items() if rng.random() < 0.5
    }
    policy = QualityPolicy(
        rules=(QualityRule("symbols", "n_symbols", tuple(range(40))),)
    )

    signals_df = quality.measure(documents(spark, rows), policy)
    cutoffs_df = quality.calibrate_cutoffs(
        signals_df, labels(spark, calibration_labels.items()), policy
    )
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert cutoffs_by_stratum.keys() == {"prose", None}
    assert (
        cutoffs_by_stratum["prose"].cutoff == 9
        and cutoffs_by_stratum[None].cutoff >= 28
    )
    assert all(row.p_value <= 0.05 / 3 for row in cutoffs_by_stratum.values())

    results = quality.apply_cutoffs(signals_df, cutoffs_df, policy).collect()
    for stratum in symbol_limits:
        held_out = [
            row
            for row in results
            if row.stratum == stratum and row.doc_id not in calibration_labels
        ]
        positive_outcomes = [row.kept for row in held_out if true_labels[row.doc_id]]
        assert positive_outcomes.count(False) <= 0.05 * len(positive_outcomes)


def test_filter_preserves_passing_rows_despite_invalid_labels(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    invalid_labels_df = labels(
        spark, [(None, 1), (9006, None), (9006, 0), (9006, 1), (5, 7)]
    )
    filtered_df = quality.drop_low_quality(docs, invalid_labels_df)
    assert filtered_df.columns == docs.columns
    expected = [row for row in edge_case_rows() if not reference_signals(row[1])[-1]]
    assert collect_sorted_tuples(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert (
        quality.drop_low_quality(documents(spark, []), labels(spark, [(1, 1)])).count()
        == 0
    )
