"""Tests for line-level deduplication across documents."""

import re

from tests.helpers import assert_same_rows, get_executed_plan, rows_of, run_sql
from tests.llm.corpora import (
    documents,
    sort_rows,
    many_tasks,
    edge_case_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from wordsway.llm import queries, queries_sql
from wordsway.llm.line_dedup import drop_common_lines


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, queries_sql.LINE_DEDUP).to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(rows_of(queries.line_dedup(spark, medium_data)), expected)


def test_counts_distinct_documents_per_normalized_line(spark):
    rows = [
        (1, "Menu\nÉté\n\ntwice\ntwice\n MENU\r"),
        (2, "\tmenu \nété\n\ntwice"),
        (2, "\tmenu \nété\n\ntwice"),
        (3, "ÉTÉ\n\nmenu \nmenU"),
        (4, "menu"),
    ]
    with many_tasks(spark):
        result = drop_common_lines(documents(spark, rows), min_docs=3)
        assert collect_sorted_tuples(
            result, "doc_id", "text", "n_lines", "n_dropped"
        ) == [
            (1, "Été\n\ntwice\ntwice", 6, 2),
            (2, "été\n\ntwice", 4, 1),
            (2, "été\n\ntwice", 4, 1),
            (3, "ÉTÉ\n\nmenu ", 4, 1),
            (4, "", 1, 1),
        ]


def test_edge_case_rows_and_extra_columns_are_preserved(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    result = drop_common_lines(docs.withColumn("N_LINES", docs.lang))
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = [(row[0], row[1] or "", "extra", 0) for row in edge_case_rows()]
    assert collect_sorted_tuples(
        result, "doc_id", "text", "dropped", "n_dropped"
    ) == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_document_with_many_common_lines(spark):
    rows = [(1, "same\n" * 100_000 + "own"), (2, "same")]
    result = drop_common_lines(documents(spark, rows), min_docs=2)
    assert collect_sorted_tuples(result, "doc_id", "text", "n_dropped") == [
        (1, "own", 100_000),
        (2, "", 1),
    ]


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
