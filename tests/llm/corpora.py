"""Small test corpora. All texts are synthetic."""

from contextlib import contextmanager
from random import Random

from pyspark.sql import functions as F

from wordsway.execution import create_local_df
from wordsway.sources.tables import SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc_no",
    "doc_tag",
    "hash_a",
    "salt",
    "slice",
    "key",
    "lines",
    "dropped",
    "size",
    "start",
    "node",
    "vertex",
    "block",
    "copies",
    "bytes",
    "stratum",
    "kept",
    "ids",
    "quality",
    "length",
    "position",
    "payload",
    "digest",
    "odd.name",
)


def prose(seed: int, num_words: int = 60) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéghilmnoprstu", k=5)) for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"])


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and long texts, duplicate rows and ids, and special characters."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "en", "web"),
        (None, prose(9004), "en", "web"),
        (None, prose(9005), None, "news"),
        (None, None, None, None),
        (9006, prose(9006), "en", None),
        (9006, prose(9006), "en", None),
        (9006, prose(9007), "fr", "web"),
        (
            -9008,
            "\n".join(prose(line + 10_000, 30) for line in range(1_000)),
            "en",
            "books",
        ),
        (9009, "İ ẞ Σ a b c\x85d \x00 \x1f 😀 é ￿ <|endoftext|> it's", "de", "É"),
    ]


@contextmanager
def many_tasks(spark, partitions: int = 5):
    """Disable partition coalescing and auto-broadcast so small tables run as multiple tasks."""
    overrides = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
