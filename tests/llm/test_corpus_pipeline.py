"""End-to-end tests for the corpus pipeline, including edge-case and empty inputs."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_rows, prose, with_conflicting_columns
from wordsway.execution import create_local_df
from wordsway.llm.staging import stage_table
from wordsway.sources.tables import SCHEMAS, table_path


def write_input_tables(spark, data_dir, rows, labels=()) -> str:
    documents(spark, rows).write.parquet(table_path(data_dir, "documents"))
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, f"{prose(n)}\nAll rights reserved", "en", "abb"[n % 3]) for n in range(400)
    ]
    low_quality = [
        (n, prose(n).replace(" ", "### "), "en", "a") for n in range(400, 440)
    ]
    duplicates = [(500, prose(1), "en", "b"), (501, prose(2) + " more", "en", "a")]
    labels = [(n, int(n < 400), 0) for n in range(420)]
    data_dir = write_input_tables(
        spark, tmp_path, [*clean, *low_quality, *duplicates, *edge_case_rows()], labels
    )

    docs = spark.read.parquet(table_path(data_dir, "documents"))
    outputs = []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = stage_table(
            apply_stage(spark, with_conflicting_columns(docs), data_dir), name
        )
        outputs.append(docs.collect())
    filtered, line_deduped, deduped, mixed, packed = (
        Counter(r.doc_id for r in rows) for rows in outputs
    )

    assert (
        filtered
        == line_deduped
        == Counter([*range(400), 500, 501, None, None, -9008, 9009, *[9006] * 3])
    )
    assert all(
        "rights" not in row.text and row.n_chars == len(row.text) for row in outputs[1]
    )
    assert line_deduped - deduped == Counter([500, 501, 9006])
    assert set(outputs[3]) <= set(outputs[2]) and max(Counter(outputs[3]).values()) == 3
    assert Counter(row.doc_id for row in outputs[4] if row.piece == 0) == mixed
    assert (
        Counter(row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect())
        == packed
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).count() == 0
    )
