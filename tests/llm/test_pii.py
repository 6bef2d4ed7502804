"""Tests for PII detection. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import read_table_rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_conflicting_columns
from wordsway.llm import pii, queries
from wordsway.llm.pii_examples import make_example
from wordsway.llm.pii_patterns import find_pattern_spans
from wordsway.llm.semi_crf import viterbi_decode, marginals


def reference_spans(text: str) -> list[tuple]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_card(value: str) -> bool:
        luhn_digits = [
            2 * d - 9 * (d > 4) if i % 2 else d
            for i, d in enumerate(reversed_digits(value))
        ]
        return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(200)])
    return pii.train_span_model(pii.generate_weak_examples(docs))


TEXT_FRAGMENTS = [
    *"a@.+- (é0",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "007",
    "4111 1111",
    "1111",
    "+49 30",
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3).map("".join))
def test_pattern_spans_match_reference(text):
    assert list(find_pattern_spans(text)) == reference_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(8, size=7)
    ends = starts + rng.integers(1, 4, size=7)
    scores = rng.normal(size=(7, 2))
    labelling_weights = {}
    for kinds in product((None, 0, 1), repeat=7):
        labelling = tuple((i, kind) for i, kind in enumerate(kinds) if kind is not None)
        pairs = combinations(dict(labelling), 2)
        if all(ends[a] <= starts[b] or ends[b] <= starts[a] for a, b in pairs):
            labelling_weights[labelling] = np.exp(
                sum(scores[segment] for segment in labelling)
            )
    expected = np.zeros_like(scores)
    for labelling, weight in labelling_weights.items():
        for segment in labelling:
            expected[segment] += weight / sum(labelling_weights.values())
    assert marginals(starts, ends, scores) == pytest.approx(expected)
    assert tuple(sorted(viterbi_decode(starts, ends, scores))) == max(
        labelling_weights, key=labelling_weights.get
    )


def test_precision_and_recall_on_held_out_examples(model):
    true_positives = num_predicted = num_expected = 0
    for seed in range(400):
        text, expected_spans = make_example(prose(5_000 + seed), Random(seed))
        spans = model.decode(text)
        true_positives += len(set(spans) & set(expected_spans))
        num_predicted = num_predicted + len(spans)
        num_expected = num_expected + len(expected_spans)
    assert (
        true_positives >= 0.95 * num_predicted and true_positives >= 0.95 * num_expected
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "write to ann [at] example [dot] org soon",
            [("email", "ann [at] example [dot] org")],
        ),
        ("or call (202) 555-0143 after six", [("phone", "(202) 555-0143")]),
        ("ask Dr. Elba Quorn about it", [("name", "Elba Quorn")]),
        (
            "set password=00aa11bb22cc33dd44ee first",
            [("secret", "00aa11bb22cc33dd44ee")],
        ),
        (
            "use +1 (202) 555-0143 4111111111111111 now",
            [("card", "4111111111111111"), ("phone", "+1 (202) 555-0143")],
        ),
        ("On 2021-03-14 version 2.4.1 cost $19.99, up 12% since 1998.", []),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, expected):
    assert not reference_spans(text)
    assert [
        (kind, text[start:end]) for kind, start, end, _ in model.find(text)
    ] == expected


def test_report_includes_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_data
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_data, "documents")
    }
    for row in queries.personal_data(spark, medium_data).collect():
        spans = reference_spans(text := texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}|AKIA", text)
    assert not texts


def test_detection_and_redaction_handle_edge_cases(spark, model):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " " * 300_000
    texts = [
        "😀 a@example.com, 192.0.2.1",
        long_text + "b@example.com",
        "x 192.0.2.1@example.com y",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()])
    )
    detected_df = pii.detect_pii(docs.withColumn("spans", F.lit(1)), model)
    assert detected_df.columns == [*docs.columns, "spans"]
    redacted = [
        row[0]
        for row in detected_df.select(
            pii.redact(detected_df.text, detected_df.spans)
        ).collect()
    ]
    unchanged = [row[1] for row in edge_case_rows()]
    assert redacted == [
        "😀 [email], [ip]",
        long_text + "[email]",
        "x [email] y",
        *unchanged,
    ]


def test_empty_table(spark):
    assert pii.detect_pii(documents(spark, [])).collect() == []
