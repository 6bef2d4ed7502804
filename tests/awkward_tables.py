"""Generate a small edge-case dataset with many ties, zeros, nulls, duplicates and boundary values.

All posts, usernames and invalid byte sequences are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordsway.sources.tables import SCHEMAS

START_TIME = datetime(2024, 6, 1, 22, tzinfo=UTC)
KNOWN_TOKENS = [
    *"good bad day tea rain null nan 007 1e5 _ i k not مرحبا".split(),
    *"abcdefgh",
]
UNKNOWN_TOKENS = ["the", "AND", "fresh", "newer", "nor"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "the and THE",
    "?!",
    'GOOD, "good"\r\ngood\\',
    "İgood K café كَتَب ١٢",
    "\U0001f600" * 130 + "\ngood",
    "bad " * 4_000,
    "good " * 4_000 + "rain",
    " ".join(KNOWN_TOKENS),
]


def write_rows(data_dir, table_name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/{table_name}.parquet"
    )


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXTS)
    return " ".join(
        rng.choices(KNOWN_TOKENS + UNKNOWN_TOKENS, k=rng.choice([1, 1, 2, 3, 5, 20]))
    )


def _author(rng: random.Random) -> str | None:
    return rng.choice(
        ["hot", "hot", "hot", "Hot", "", None, f"user{rng.randrange(60)}"]
    )


def _generate_tweets(rng: random.Random):
    targets = ["0", "4"] * 6 + ["2", "4.0", " 4", "", None]
    for row_id in [-5, 0, 2**62, *range(1, 400)]:
        yield row_id, rng.choice(targets), None, "", None, _author(rng), _random_text(
            rng
        )
    yield 400, "4", None, None, None, "wordless", "?!"


def _generate_feed_rows(rng: random.Random):
    delays = [timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(days=2)]
    delays += [timedelta(0), timedelta(minutes=-5)]
    for tweet_id in rng.sample(range(-50, 10_000), 150):
        posted_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(60), microseconds=-rng.randrange(2)
        )
        author = _author(rng)
        nullable_posted_at = rng.choice([posted_at] * 9 + [None])
        for revision in rng.choice([[1], [1], [1, 2], [1, 2, 3], [2], [1, 3]]):
            row = (
                tweet_id,
                revision,
                author,
                nullable_posted_at,
                posted_at + rng.choice(delays),
                _random_text(rng),
            )
            yield from [row] * rng.choice([1, 1, 3])


def _generate_prediction_log(rng: random.Random):
    probabilities = [0.0, 1.0, 0.5, 0.07, 0.29, 0.57, 0.58, 0.7, 0.1 + 0.2, 5e-324]
    probabilities += [None, float("nan"), -0.1, 1.5]
    class_values = [0.0, 1.0] * 4 + [None, 2.0, 0.5]
    runs = {
        1: (class_values, class_values),
        2: (class_values, class_values),
        3: (class_values, [1.0]),
        4: ([1.0], class_values),
        5: ([0.0], [None]),
        99: (class_values, class_values),
    }
    for run_id, (labels, predictions) in runs.items():
        for row_id in rng.sample(range(200), 120):
            probability = rng.choice([rng.random(), rng.choice(probabilities)])
            timestamp = START_TIME + timedelta(minutes=rng.randrange(600))
            row = (
                run_id,
                row_id,
                rng.choice(labels),
                rng.choice(predictions),
                probability,
                timestamp,
            )
            yield from [row] * rng.choice([1, 1, 1, 4])


def _terms(rng: random.Random):
    vocabularies = {
        "current": [*KNOWN_TOKENS, "unused", "two\nlines"],
        "previous": [*KNOWN_TOKENS[3:], "fresh"],
    }
    for model_name, tokens in vocabularies.items():
        # Indices are non-contiguous. Weights are binary fractions so that sums tie exactly.
        for index, token in zip(rng.sample(range(99), len(tokens)), tokens):
            idf = (
                1.0
                if token in ("good", "bad")
                else rng.choice([0.0, 0.5, 1.0, 1.0, 2.0, 2.0])
            )
            fixed_weight = {"good": 0.5, "bad": -0.5}.get(token)
            yield model_name, index, token, idf, fixed_weight or rng.choice(
                [0.0, 0.25, -0.25, 0.5, -0.5, 1.0]
            )


def _generate_tree_nodes(
    rng: random.Random, tree_id: int, node_id: int, depth: int
) -> list[tuple]:
    if depth == 0 or (node_id > 1 and rng.random() < 0.25):
        positives = rng.randrange(65)
        return [(tree_id, node_id, None, None, 64 - positives, positives)]
    left = _generate_tree_nodes(rng, tree_id, 2 * node_id, depth - 1)
    right = _generate_tree_nodes(rng, tree_id, 2 * node_id + 1, depth - 1)
    class_counts = left[0][4] + right[0][4], left[0][5] + right[0][5]
    split = rng.choice([*KNOWN_TOKENS[:7], "unused"]), rng.choice(
        [-0.5, 0.0, 0.25, 0.5, 1.0, 2.0]
    )
    return [(tree_id, node_id, *split, *class_counts), *left, *right]


def _generate_file_rows():
    file_specs = [
        (
            None,
            None,
            b'"4","1","d","q","u","good, good day"\n"0","2","d","q","u","bad\n\nday"\n',
        ),
        (
            "UTF-8",
            "backslash",
            b'4,3,d,q,u,"say \\"hi\\",\nok"\n\n\n0,4,d,q,u,"a\\\\"\n0,5,,,,x',
        ),
        (
            "UTF-8",
            "doubled",
            b'4,6,d,q,u,"say ""hi"",\nok"\n0,7,d,q,u,"a\\"\n0,8,d,q,u,""""\n',
        ),
        (
            "ISO-8859-1",
            "doubled",
            b"target,id,date,flag,user,text\n4,9,d,q,Zo\xeb,caf\xe9 \x85\n",
        ),
        ("ISO-8859-1", None, b'0,10,d,q,u,"\xff \\"x\\""\n'),
        ("UTF-8", None, b"4,11,d,q,u,caf\xe9 \xf0\x9f\x98 ok \xf0\x9f\x98\x80\n"),
        (None, None, b""),
        (None, None, b"\n\n"),
        (
            None,
            None,
            b'4,12\n4,13,d,q,u,good,extra,\n4,14,d,q,u,""\n2,15,d,q,u,\n,,,,,\n  \n""\n',
        ),
        (
            None,
            None,
            b'0,16,d,q, u ,   \n 4,17,d,q,u,x\n4.0,18,d,q,u,x\n#4,19,d,q,null,5" disk\n',
        ),
        (
            None,
            None,
            b'4,20,d,q,null,null\n4,20,d,q,null,null\n0,21,d,q,u,5" disk\n2,22,d,q,u,x',
        ),
        (None, "doubled", b'4,23,d,q,u,"' + b'long ""text"",\n' * 20_000 + b'"\n'),
    ]
    for file_id, file_spec in enumerate([*file_specs, file_specs[0]], start=-1):
        yield file_id, "export.csv", START_TIME - timedelta(
            hours=file_id % 5
        ), *file_spec


def _write_fixed_tables(data_dir, rng: random.Random) -> None:
    names = ["Plain", 'Forest, "deep"', " padded ", "", "two\r\nlines\\", "null"]
    durations = [1.5, None, 0.1 + 0.2]
    runs = [
        (i + 1, name, START_TIME, durations[i % 3], durations[i % 2])
        for i, name in enumerate(names)
    ]
    write_rows(data_dir, "scoring_runs", runs)
    stop_words = ["the", "THE", "And", "not", " day", "isn't", "", None]
    write_rows(
        data_dir,
        "stop_words",
        [*(("english", word) for word in stop_words), ("blank", None)],
    )
    write_rows(
        data_dir,
        "saved_models",
        [("current", -0.5, START_TIME), ("previous", 0.25, START_TIME)],
    )
    write_rows(data_dir, "saved_terms", _terms(rng))
    depths = {3: 0, 5: 1, 6: 3, 10: 4, 11: 5, 12: 6, 20: 6, 21: 2}
    nodes = [
        node
        for tree_id, depth in depths.items()
        for node in _generate_tree_nodes(rng, tree_id, 1, depth)
    ]
    write_rows(data_dir, "saved_tree_nodes", rng.sample(nodes, len(nodes)))


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    _write_fixed_tables(data_dir, rng)
    fact_tables = {
        "tweets": list(_generate_tweets(rng)),
        "tweet_feed": list(_generate_feed_rows(rng)),
        "prediction_log": list(_generate_prediction_log(rng)),
        "tweet_files": list(_generate_file_rows()),
        "documents": [
            (doc_id, _random_text(rng), None, None, None) for doc_id in range(150)
        ],
        "labels": [
            (doc_id, None, rng.choice([0, 0, 1, 1, 2, None]))
            for doc_id in range(20, 170)
        ],
    }
    for table_name, rows in fact_tables.items():
        write_rows(data_dir, table_name, rng.sample(rows, len(rows)))
    return str(data_dir)


def write_tables_without_posts(data_dir) -> str:
    _write_fixed_tables(data_dir, random.Random(7))
    for table_name in ("tweets", "tweet_feed", "prediction_log", "tweet_files"):
        write_rows(data_dir, table_name, [])
    return str(data_dir)
