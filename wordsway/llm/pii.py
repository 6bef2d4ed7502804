"""Detect and redact PII using regex patterns and a semi-Markov conditional random field.

Patterns match well-formed addresses and numbers. The model adds what they miss, such as spelled
out addresses, local phone numbers, names after a title and credentials. It scores whole candidate
segments and predicts their boundaries and kinds jointly. Detection requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wordsway.execution import collect_bounded
from wordsway.llm.columns import text_or_empty
from wordsway.llm.pii_examples import PII_TEMPLATES, make_example
from wordsway.llm.pii_patterns import Span, find_pattern_spans
from wordsway.llm.pii_segments import TRIGGER_PATTERN, build_lattices
from wordsway.llm.semi_crf import FEATURE_SLOTS, Lattice, viterbi_decode, fit_weights

PII_KINDS = tuple(PII_TEMPLATES)

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_DETECTED_SPANS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))
_EXAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_PASSAGE_CHARS = 300


@dataclass(frozen=True)
class SpanModel:
    """A PII span model with one weight per feature slot and kind in ``PII_KINDS``."""

    weights: np.ndarray

    def decode(self, text: str) -> list[Span]:
        """Return the best labelling, pruning segments with no positive score as they can't help."""
        candidates = []
        for starts, ends, features in build_lattices(text):
            scores = self.weights[features].sum(axis=1)
            is_positive = scores.max(axis=1) > 0
            candidates.append(
                (starts[is_positive], ends[is_positive], scores[is_positive])
            )
        if not candidates:
            return []
        starts, ends, scores = map(np.concatenate, zip(*candidates))
        best_path = viterbi_decode(starts, ends, scores)
        return [
            Span(PII_KINDS[kind], int(starts[idx]), int(ends[idx]))
            for idx, kind in best_path
        ]

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return pattern spans plus model spans they don't fully cover, sorted by kind and start."""
        spans, covered = [], np.zeros(len(text), bool)
        for span in find_pattern_spans(text):
            spans.append((*span, True))
            covered[span.start : span.end] = True
        spans += [
            (*s, False) for s in self.decode(text) if not covered[s.start : s.end].all()
        ]
        return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def generate_weak_examples(
    docs: DataFrame, count: int = 6_000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` labelled examples from one passage each of up to ``count`` documents."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
    # Pre-filter by hash so the single merge task's input stays near the sample size for any corpus.
    fraction = 2 * count / max(docs.count(), 1)
    start = (
        F.pmod(
            sample_hash,
            F.greatest(F.length(text_or_empty()) - _PASSAGE_CHARS, F.lit(1)),
        )
        + 1
    )
    sample = (
        docs.select(
            sample_hash.alias("draw"),
            F.substring(text_or_empty(), start, _PASSAGE_CHARS),
        )
        .where(F.col("draw") < (fraction - 0.5) * 2.0**64)
        .orderBy("draw")
        .limit(count)
    )
    passages = sample.toArrow()[1].to_pylist() or [""]

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for example_ids in (batch[0].to_pylist() for batch in batches):
            inputs = (
                (passages[n % len(passages)], Random(f"{seed} {n}"))
                for n in example_ids
            )
            examples = [make_example(passage, rng) for passage, rng in inputs]
            yield pa.record_batch(
                list(map(list, zip(*examples))), schema=_EXAMPLE_SCHEMA
            )

    return docs.sparkSession.range(0, count, 1, 4).mapInArrow(
        generate, from_arrow_schema(_EXAMPLE_SCHEMA)
    )


def _train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [example for batch in batches for example in batch.to_pylist()]
    training_data = []
    for example in sorted(examples, key=lambda example: example["draw"]):
        if lattices := list(build_lattices(example["text"] or "")):
            spans = example["spans"] or []
            gold_spans = [
                (span["start"], span["end"], PII_KINDS.index(span["kind"]))
                for span in spans
            ]
            training_data.append(
                (Lattice(*map(np.concatenate, zip(*lattices))), gold_spans)
            )
    weights = fit_weights(training_data, len(PII_KINDS)).ravel()
    yield pa.record_batch(
        {"cell": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def train_span_model(
    examples: DataFrame, max_examples: int = 20_000, num_partitions: int = 4
) -> SpanModel:
    """Train on at most ``max_examples`` rows, each a short ``text`` with its gold ``spans``.

    One model is trained per partition, and their weights are averaged.
    """
    weight_sums = (
        examples.select("text", "spans", F.xxhash64("text").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
        .repartitionById(
            num_partitions, F.pmod("draw", F.lit(num_partitions)).cast("int")
        )
        .mapInArrow(_train_partition, "cell long, weight double")
        .groupBy("cell")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = np.zeros(FEATURE_SLOTS * len(PII_KINDS), np.float32)
    table = collect_bounded(weight_sums, len(weights), "The span model")
    weights[table["cell"].to_numpy()] = table["weight"].to_numpy() / num_partitions
    return SpanModel(weights.reshape(FEATURE_SLOTS, len(PII_KINDS)))


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column with each detection's ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points. Spans are sorted in ``PII_KINDS`` order, then by position. Without a
    ``model``, one is trained on :func:`generate_weak_examples` output for these documents.

    Null or empty text has no spans, and long text is scanned in full, in linear time. Detection
    uses only each row's text, so ids and duplicates don't matter. Ties between labellings go to the
    one that ends earlier. Other columns pass through unless they are named ``spans``. Empty input
    produces an empty result.
    """
    model = model or train_span_model(generate_weak_examples(docs))
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf(from_arrow_type(_DETECTED_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        find = SpanModel(weights_bc.value).find
        trigger_mask = pc.match_substring_regex(texts, TRIGGER_PATTERN)
        pairs = zip(texts, trigger_mask.to_pylist())
        return pa.array(
            [find(text.as_py()) if has_trigger else [] for text, has_trigger in pairs],
            _DETECTED_SPANS_TYPE,
        )

    return docs.withColumn("spans", find_spans(text_or_empty()))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged."""

    def replace_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        with_placeholder = F.concat(
            acc["text"], gap_text, F.lit("["), span["kind"], F.lit("]")
        )
        redacted = F.when(span["start"] < acc["end"], acc["text"]).otherwise(
            with_placeholder
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(sorted_spans, initial, replace_span, append_remainder)
