"""Result comparison helpers and pure-Python reference implementations of the basic steps."""

import hashlib
import math
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def rows_of(frame) -> list[dict]:
    return frame.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_executed_plan(frame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def _sort_key(value):
    if isinstance(value, dict):
        items_floats_last = sorted(
            value.items(), key=lambda item: (isinstance(item[1], float), item[0])
        )
        return repr([_sort_key(item) for _, item in items_floats_last])
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return repr(value.timestamp())
    return f"{value + 0.0:.5e}" if isinstance(value, float) else repr(value)


def _is_close(actual, expected) -> bool:
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], value) for name, value in expected.items()
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in value and type, ignoring order. Floats must agree to nine digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def reference_tokens(text: str | None, stop_words=()) -> list[str]:
    tokens = re.findall("[a-z0-9_ء-ي]+", (text or "").lower())
    return [token for token in tokens if token not in stop_words]


def reference_bucket(key: int, num_buckets: int = 10_000) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % num_buckets


def reference_stop_words(data_dir: str, list_name: str = "english") -> set[str]:
    rows = read_table_rows(data_dir, "stop_words")
    return {
        row["word"].lower()
        for row in rows
        if row["list_name"] == list_name and row["word"]
    }


def reference_corpus(data_dir: str, stop_list: str = "english") -> list[dict]:
    """The labelled posts, each with its ``label``, content ``tokens`` and ``is_training``."""
    stop_words = reference_stop_words(data_dir, stop_list)
    return [
        {
            **post,
            "label": float(post["target"] == "4"),
            "tokens": reference_tokens(post["text"], stop_words),
            "is_training": reference_bucket(post["row_id"]) < 7_000,
        }
        for post in read_table_rows(data_dir, "tweets")
        if post["text"] and post["target"] in ("0", "4")
    ]


def reference_vocabulary(
    posts: list[dict], max_terms: int = 50_000
) -> dict[str, float]:
    """Return a mapping from token to IDF, in vocabulary order."""
    term_freq = Counter(token for post in posts for token in post["tokens"])
    doc_freq = Counter(token for post in posts for token in set(post["tokens"]))
    vocabulary = sorted(
        (t for t in term_freq if doc_freq[t] >= 5), key=lambda t: (-term_freq[t], t)
    )
    return {
        t: math.log((len(posts) + 1) / (doc_freq[t] + 1))
        for t in vocabulary[:max_terms]
    }
