"""Tests for token encoding against the reference tokenizer and for sequence packing invariants."""

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import rows_of, read_table_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.llm import queries
from wordsway.llm.packing import (
    Packer,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from wordsway.llm.tokens import TokenEncoder


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def check_sequence_lengths(chunks_df) -> list[int]:
    seq_lengths = defaultdict(int)
    for chunk in sorted(rows_of(chunks_df), key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    return list(seq_lengths.values())


TEXT_FRAGMENTS = [
    *"aZéßÿµ.,!'<|> \n\t\x0b\x1c\x85\xa01İΣ́̌",
    "'s",
    "<|endoftext|>",
    "the",
    "J",
]


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, text):
    encode, tokenizer = encoder_and_tokenizer
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_brute_force(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), 20)
    assert sorted(np.bincount(bins, lengths)) == sorted(bin_loads)


def test_report_packs_all_tokens_with_near_optimal_sequence_count(spark, small_data):
    chunks_df = queries.best_fit_packing(spark, small_data)
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_data, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 4096)
    ]
    assert collect_sorted_tuples(
        chunks_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    seq_lengths = check_sequence_lengths(chunks_df)
    assert max(seq_lengths) <= 4096 and len(seq_lengths) <= sum(seq_lengths) / 4096 + 2


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [*edge_case_rows(), (1, "a " * 63), (2, "a " * 64), (3, "a " * 127)]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks_df = pack_documents(docs, queries.tokenizer_file(), 1, Packer(64))
    assert max(check_sequence_lengths(chunks_df)) <= 64
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(chunks_df), "sequence_id", "ids")
    )
    unpacked_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in chunks_df.collect()
    ]
    assert sort_rows(unpacked_chunks) == sort_rows(reference_chunks(rows, 64))


def test_underfilled_bins_are_merged_across_multiple_tree_levels(spark):
    rng = Random(0)
    docs = documents(
        spark, [(n, "a " * rng.randrange(3)) for n in range(60)]
    ).repartition(12)
    packer = Packer(capacity=200, fan_in=2)
    assert (
        len(
            check_sequence_lengths(
                pack_documents(docs, queries.tokenizer_file(), 1, packer)
            )
        )
        == 1
    )


def test_bins_exceeding_max_residual_are_preserved(spark):
    docs = documents(spark, [(n, "a " * 5) for n in range(40)]).repartition(2)
    packer = Packer(capacity=10, max_residual=3)
    assert (
        check_sequence_lengths(
            pack_documents(docs, queries.tokenizer_file(), 1, packer)
        )
        == [6] * 40
    )


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), queries.tokenizer_file(), 1).count() == 0
    )
