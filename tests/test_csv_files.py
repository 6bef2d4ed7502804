"""Tests for reading, landing and validating CSV deliveries. All records are synthetic."""

import csv
import io
import os
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_tables import START_TIME, write_rows
from tests.helpers import assert_same_rows, rows_of, read_table_rows
from wordsway import study
from wordsway.execution import create_local_df
from wordsway.operators.corpus import labelled_corpus
from wordsway.plans import backfills, loading
from wordsway.sources import storage
from wordsway.sources.csv_files import (
    NARROW_FIELDS,
    RECORD_FIELDS,
    read_csv_folder,
    read_labelled_csv,
)
from wordsway.sources.deliveries import land_deliveries, parse_deliveries
from wordsway.sources.tables import read_table
from wordsway.streaming import ingest

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data", ["small_data", "awkward_data", "empty_data"]
)
RAW_FILE_SCHEMA = (
    "file_id bigint, text_encoding string, quote_escape string, file_bytes binary"
)
CSV_ALPHABET = 'ab ,"\\\n\r\t\0éم#\uffff\ufeff'


def reference_records(delivery: dict) -> list[list[str]]:
    """Parse a delivery into records with Python's built-in CSV reader."""
    csv.field_size_limit(10_000_000)
    text = delivery["file_bytes"].decode(
        delivery["text_encoding"] or "UTF-8", "replace"
    )
    doublequote = delivery["quote_escape"] == "doubled"
    dialect = {"doublequote": doublequote, "escapechar": None if doublequote else "\\"}
    return [
        record
        for record in csv.reader(io.StringIO(text, newline="\n"), **dialect)
        if record
    ]


def reference_rows(data_dir: str) -> list[dict]:
    return [
        {"file_id": delivery["file_id"]}
        | {name: value or None for name, value in zip(RECORD_FIELDS, record + [""] * 6)}
        for delivery in read_table_rows(data_dir, "tweet_files")
        for record in reference_records(delivery)
    ]


def reference_labelled_rows(data_dir: str, *columns: str) -> list[dict]:
    return [
        {**{name: row[name] for name in columns}, "label": float(row["target"] == "4")}
        for row in reference_rows(data_dir)
        if row["text"] and row["target"] in ("0", "4")
    ]


def plain_verdict(record: list[str]) -> str:
    if len(record) != 6:
        return "short" if len(record) < 6 else "long"
    if record[0] not in ("0", "2", "4"):
        return "bad_target"
    return "valid" if record[5] else "empty_text"


@PARAMETRIZE_DATASETS
def test_parsed_deliveries_match_python_csv_reader(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        rows_of(loading.read_tweet_files(spark, data_dir)), reference_rows(data_dir)
    )


@PARAMETRIZE_DATASETS
def test_load_overwrites_corpus_table_and_logs_row_count(
    spark, request, data, tmp_path, caplog
):
    data_dir = request.getfixturevalue(data)
    output_dir = str(tmp_path / "corpus")
    expected = reference_labelled_rows(data_dir, "target", "user_name", "text")
    loading.load_labelled_corpus(spark, data_dir, output_dir)
    with caplog.at_level("INFO", logger="wordsway"):
        assert_same_rows(
            rows_of(loading.load_labelled_corpus(spark, data_dir, output_dir)), expected
        )
    assert f"Kept {len(expected)} labelled posts" in caplog.text


@PARAMETRIZE_DATASETS
def test_streaming_ingest_matches_reference_corpus(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = reference_labelled_rows(data_dir, "file_id", "user_name", "text")
    assert_same_rows(
        rows_of(backfills.stream_ingest_tweet_files(spark, data_dir)), expected
    )


@PARAMETRIZE_DATASETS
def test_validation_reports_record_counts_for_every_file(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for delivery in read_table_rows(data_dir, "tweet_files"):
        status_counts = Counter(map(plain_verdict, reference_records(delivery)))
        statuses = ("short", "long", "bad_target", "empty_text", "valid")
        counts = {f"{status}_records": status_counts[status] for status in statuses}
        expected.append(
            {"file_id": delivery["file_id"], "records": status_counts.total(), **counts}
        )
    assert_same_rows(rows_of(loading.validate_tweet_files(spark, data_dir)), expected)


def test_invalid_records_are_quarantined_with_reason(spark, awkward_data, tmp_path):
    loading.validate_tweet_files(spark, awkward_data, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "checked_records" / "quarantined=true")
    )
    expected = [
        {
            "file_id": delivery["file_id"],
            "record_no": record_no,
            "reason": plain_verdict(record),
        }
        for delivery in read_table_rows(awkward_data, "tweet_files")
        for record_no, record in enumerate(reference_records(delivery), start=1)
        if plain_verdict(record) != "valid"
    ]
    assert_same_rows(
        rows_of(quarantine_df.select("file_id", "record_no", "reason")), expected
    )
    assert (
        quarantine_df.filter("reason = 'long'").first().record
        == "4,13,d,q,u,good,extra,"
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text(CSV_ALPHABET), min_size=6, max_size=6), max_size=20))
def test_quoted_fields_round_trip_in_both_escape_styles(spark, records):
    escape_functions = {
        "doubled": lambda field: field.replace('"', '""'),
        "backslash": lambda field: field.replace("\\", "\\\\").replace('"', '\\"'),
    }
    deliveries = []
    for file_id, (style, escape) in enumerate(escape_functions.items()):
        lines = [
            ",".join(f'"{escape(field)}"' for field in record) for record in records
        ]
        deliveries.append((file_id, None, style, "\n".join(lines).encode()))
    parsed = parse_deliveries(
        create_local_df(spark, deliveries, RAW_FILE_SCHEMA)
    ).collect()
    expected = [
        (n, *[field or None for field in record]) for n in (0, 1) for record in records
    ]
    assert [tuple(row) for row in parsed] == expected


def test_only_records_from_large_files_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr("wordsway.sources.deliveries._LARGE_FILE_BYTES", 100_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_csv = "".join(
        f'4,{tweet_id},d,q,u,"two\nlines"\n' for tweet_id in range(10_000)
    ).encode()
    files = [(1, None, None, large_csv), (2, None, None, b"0,x,d,q,u,small\n" * 99)]
    records_df = parse_deliveries(create_local_df(session, files, RAW_FILE_SCHEMA))
    assert (records_df.select("tweet_id").distinct().count(), records_df.count()) == (
        10_001,
        10_099,
    )
    file_partitions = (
        records_df.selectExpr("file_id", "spark_partition_id()").distinct().collect()
    )
    assert Counter(row.file_id for row in file_partitions) == {1: 8, 2: 1}


def test_all_jobs_parse_files_consistently(spark, tmp_path, monkeypatch):
    contents = [
        "\ufeff4,1,d,q,u,first\n4,2,d,q,u,a\uffffb\n",
        '\ufeff"0",3,d,q,u,second\n0,4,d,q,u,"c\uffffd"\n',
        "4,5,d,q,u,wide" + ",x" * 21_000 + "\n0,6,d,q,u,after",
    ]
    files = [
        (file_id, "f.csv", START_TIME, None, style, contents[file_id % 3].encode())
        for file_id, style in enumerate([None] * 3 + ["doubled"] * 3)
    ]
    write_rows(tmp_path, "tweet_files", files)
    data_dir, corpora = str(tmp_path), []
    monkeypatch.setattr(
        study, "run_study", lambda corpus_df, *_: corpora.append(corpus_df)
    )
    monkeypatch.setattr(study, "read_evaluation", lambda *_: None)
    study.run_study_on_files(spark, data_dir, "unused")
    land_deliveries(read_table(spark, data_dir, "tweet_files"), f"{data_dir}/landed")
    study.run_study_on_files(spark, f"{data_dir}/landed", "unused")
    corpora += loading.read_tweet_files(spark, data_dir), loading.load_labelled_corpus(
        spark, data_dir
    )
    corpora.append(backfills.stream_ingest_tweet_files(spark, data_dir))

    expected = Counter(2 * ["first", "a\uffffb", "second", "c\uffffd", "wide", "after"])
    for corpus_df in corpora:
        assert Counter(row.text for row in corpus_df.collect()) == expected
    validation_counts = loading.validate_tweet_files(spark, data_dir).groupBy()
    assert validation_counts.sum("valid_records", "long_records").first() == (10, 2)


def test_late_arriving_and_plain_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    dialect_dir = landing_dir / "text_encoding=UTF-8" / "quote_escape=backslash"
    dialect_dir.mkdir(parents=True)
    (dialect_dir / "file_id=1.csv").write_text("4,1,d,q,u,new\n")
    ingest.start_ingest(spark, str(landing_dir), job_dir).awaitTermination()
    for late_file in (
        dialect_dir / "file_id=2.csv",
        landing_dir / "texts.csv",
        landing_dir / "other",
    ):
        late_file.write_text(f"0,2,d,q,u,{late_file.name}\n")
        os.utime(late_file, (time.time() - 30 * 86_400,) * 2)
    for _ in range(2):
        ingest.start_ingest(spark, str(landing_dir), job_dir).awaitTermination()
    rows = ingest.read_ingested(spark, job_dir).select("text", "file_id").collect()
    assert sorted(rows) == [
        ("file_id=2.csv", 2),
        ("new", 1),
        ("other", None),
        ("texts.csv", None),
    ]


def test_column_limit_is_raised_only_for_files_with_many_commas(spark, tmp_path):
    widths = [6, NARROW_FIELDS, NARROW_FIELDS + 1, 200_000]
    files = [
        (width, None, None, b"4,1,d,q,u,a\xff" + b",x" * (width - 6))
        for width in widths
    ]
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    land_deliveries(create_local_df(spark, files, RAW_FILE_SCHEMA), str(landing_dir))
    narrow_files = {path.stem for path in landing_dir.glob("*.narrow/*/*.csv")}
    assert narrow_files == {"file_id=6", f"file_id={NARROW_FIELDS}"}
    ingest.start_ingest(spark, str(landing_dir), job_dir).awaitTermination()
    rows = ingest.read_ingested(spark, job_dir).select("file_id", "text").collect()
    assert sorted(rows) == [(width, "a\ufffd") for width in widths]


def test_many_small_files_are_ingested_by_few_tasks(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    files = [
        (file_id, None, None, b"4,1,d,q,u,small\n")
        for file_id in range(100 * num_cores)
    ]
    landing_dir = str(tmp_path / "landing")
    job_dir = tmp_path / "job"
    land_deliveries(create_local_df(spark, files, RAW_FILE_SCHEMA), landing_dir)
    ingest.start_ingest(spark, landing_dir, str(job_dir)).awaitTermination()
    assert ingest.read_ingested(spark, str(job_dir)).count() == len(files)
    assert len(list(job_dir.rglob("*.parquet"))) < 2 * num_cores


def test_files_can_be_landed_on_any_hadoop_file_system(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    expected = reference_labelled_rows(awkward_data, "file_id", "user_name", "text")
    assert_same_rows(
        rows_of(backfills.stream_ingest_tweet_files(spark, awkward_data)), expected
    )


def test_landing_directory_can_also_contain_plain_files(spark, awkward_data, tmp_path):
    deliveries_df = read_table(spark, awkward_data, "tweet_files")
    land_deliveries(deliveries_df, str(tmp_path))
    assert len(list(tmp_path.rglob("*.csv"))) == deliveries_df.count()
    (tmp_path / "extra.csv").write_text("4,1,d,q,u,from a plain file\n")
    corpus_df = labelled_corpus(read_csv_folder(spark, str(tmp_path))).select(
        "text", "label"
    )
    expected = [
        *reference_labelled_rows(awkward_data, "text"),
        {"text": "from a plain file", "label": 1.0},
    ]
    assert_same_rows(rows_of(corpus_df), expected)


def test_plain_file_is_read_by_column_position_and_cleaned(spark, tmp_path):
    lines = [
        '"4","1","d","q","u1","good, good day"',
        '"0","2","d","q","u2","bad\nday"',
        '"2","3","d","q","u3","just a day"',
        '"4","4","d","q","u4",""',
        '"0","5","d","q","u5","   "',
        '"4.0","6","d","q","u6","good"',
        '" 4","7","d","q","u7","good"',
        ',"8","d","q","u8","good"',
        '"4","9"',
        '"4","1","d","q","u1","good, good day"',
    ]
    (tmp_path / "posts.csv").write_text("\n".join(lines))
    records_df = read_labelled_csv(spark, str(tmp_path / "posts.csv"))
    assert records_df.count() == 10
    labelled_rows = labelled_corpus(records_df).select("tweet_id", "label").collect()
    assert [tuple(row) for row in labelled_rows] == [
        ("1", 1.0),
        ("2", 0.0),
        ("5", 0.0),
        ("1", 1.0),
    ]


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "posts.csv").write_bytes(b'4,1,d,q,u,"say ""hi"", caf\xe9"\r\n')
    records_df = read_csv_folder(
        spark, str(tmp_path), escape='"', encoding="ISO-8859-1"
    )
    assert records_df.first().text == 'say "hi", café'
