"""Tests for sharding: balanced shard sizes, contiguous slots and a small edge cut."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa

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
from wordsway.llm import queries
from wordsway.llm.sharding import approve_moves, shard_documents, write_shards


def get_shard_sizes(rows) -> list[int]:
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def test_report_balances_shards_and_colocates_duplicates(spark, medium_data):
    rows = queries.sharding(spark, medium_data).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(medium_data, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) <= 1.03 * min(shard_sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_quotas_split_oversized_duplicate_group(spark):
    docs = documents(spark, [(n, prose(n if n % 3 else 0, 5)) for n in range(2_400)])
    rows = shard_documents(docs, 8).collect()
    shard_sizes = get_shard_sizes(rows)
    assert max(shard_sizes) <= 1.03 * min(shard_sizes)
    assert max(Counter(row.shard for row in rows if row.doc_id % 3 == 0).values()) > 250


def test_label_propagation_finds_communities_when_all_documents_are_linked(spark):
    rng = Random(0)
    edges = [(n, n - n % 10 + rng.randrange(10)) for n in range(800) for _ in range(4)]
    edges_df = create_local_df(
        spark, [*edges, (1, 5_000), (None, 2)], "doc_id long, other_id long"
    )
    with many_tasks(spark, 3):
        docs = documents(spark, [(n, f"{n:04}") for n in range(800)])
        rows = shard_documents(docs, 4, edges_df, slack=0.05, steps=6).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert max(get_shard_sizes(rows)) <= 1.05 * 1_000
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_full_shards_can_swap_but_not_exceed_capacity():
    requests = pa.table(
        {
            "shard": [0, 1, 2],
            "target": [1, 0, 1],
            "rank": [5, 1, 2],
            "weight": [4, 4, 3],
        }
    )
    approved_moves, shard_sizes = approve_moves(
        requests, np.array([10, 10, 10]), capacity=10
    )
    assert sorted(approved_moves) == [
        (0, 1, 5),
        (1, 0, 1),
    ] and shard_sizes.tolist() == [10, 10, 10]


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    write_shards(
        shard_documents(
            with_conflicting_columns(documents(spark, edge_case_rows())), 3
        ),
        f"{tmp_path}/out",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_tuples(
        stored_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(edge_case_rows())
    rows = stored_df.collect()
    assert max(get_shard_sizes(rows)) == max(row.size for row in rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len({row.shard for row in rows if row.doc_id == 9006}) == 1


def test_empty_table(spark):
    assert shard_documents(documents(spark, []), 4).count() == 0
