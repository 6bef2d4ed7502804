"""Executor-side batch processing for :mod:`wordsway.llm.suffix_dedup`.

A window is ``length`` consecutive bytes, and its anchor (minimizer) is the short substring with the
smallest hash. Identical windows have the same anchor at the same offset, so only suffixes starting
at anchors need to be sorted. Consecutive windows that share an anchor form a span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from wordsway.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    sliding_uint64_view,
    concat_ranges,
    find_run_starts,
    hash_int64,
    split_batches,
    align_batches_to_groups,
)
from wordsway.llm.deep_shallow import deep_shallow_sort

ANCHOR_COLUMNS = (
    "doc_no long, doc_tag long, origin long, key long, number int, repeats int"
)
# A span starts ``lead`` bytes before its anchor. Rows with a non-null ``end`` are duplicate ranges.
SPAN_COLUMNS = (
    "doc_no long, doc_tag long, start long, end long, "
    "key long, lead long, repeats long, bytes binary"
)
_SLICE_BYTES = 128 * 1024
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class TextSpans(NamedTuple):
    """The spans in a batch of texts. Each entry represents ``repeats`` identical spans."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray
    repeats: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _rows(source: pa.RecordBatch, rows: np.ndarray, **columns) -> pa.RecordBatch:
    """Build a ``SPAN_COLUMNS`` batch for the documents at ``rows``. Omitted columns are null."""
    arrays = {name: source[name].take(rows) for name in ("doc_no", "doc_tag")}
    for name in ("start", "end", "key", "lead", "repeats", "bytes"):
        dtype = pa.binary() if name == "bytes" else pa.int64()
        values = columns.get(name)
        arrays[name] = (
            pa.nulls(len(rows), dtype) if values is None else pa.array(values, dtype)
        )
    return pa.record_batch(arrays)


def _slice_texts(
    texts: list[bytes], rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list:
    return [
        texts[row][a:b]
        for row, a, b in zip(rows.tolist(), starts.tolist(), stops.tolist())
    ]


@dataclass(frozen=True)
class SparseSuffixes:
    """Finds duplicate windows of ``length`` bytes. ``length`` must be at least 8."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to be rare, short enough for many windows to share one."""
        return 8 * min(4, max(1, self.length // 32))

    @property
    def offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.anchor_bytes + 1

    def _stretches(self, texts: pa.Array) -> TextSpans:
        data, text_offsets = get_bytes_and_offsets(texts)
        keys = chunk_hashes = hash_int64(sliding_uint64_view(data))
        for offset in range(8, self.anchor_bytes, 8):
            keys = keys[:-8] * GOLDEN_RATIO_64 + chunk_hashes[offset:]
        packed_keys = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
        positions = concat_ranges(
            text_offsets[:-1], np.diff(text_offsets) - self.length + 1
        )
        minimizers = _sliding_minimum(packed_keys, self.offsets)[positions]
        run_starts = find_run_starts(minimizers)
        start = positions[run_starts]
        n_windows = np.diff(run_starts, append=len(minimizers))
        anchor = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        row = np.searchsorted(text_offsets, start, "right") - 1
        key = keys[anchor].view(np.int64)

        # Periodic text has an anchor in every period, so emit each run of identical spans once.
        is_repeat = np.ones(len(row), bool)
        is_repeat[find_run_starts(row, key, n_windows, anchor - start)] = False
        window_view = sliding_window_view(data, self.length)
        for window_start in (start, start + n_windows - 1):
            current = window_start[is_repeat]
            previous = (window_start - n_windows)[is_repeat]
            is_repeat[is_repeat] = (window_view[current] == window_view[previous]).all(
                axis=1
            )
        keep_indices = np.flatnonzero(~is_repeat)
        row = row[keep_indices]
        return TextSpans(
            row=row,
            number=np.arange(len(row)) - np.searchsorted(row, row),
            start=start[keep_indices] - text_offsets[row],
            windows=n_windows[keep_indices],
            lead=(anchor - start)[keep_indices],
            key=key[keep_indices],
            repeats=np.diff(keep_indices, append=len(is_repeat)),
        )

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``ANCHOR_COLUMNS`` batches with each span's anchor hash and no text."""
        for batch in split_batches(batches, "bytes", _SLICE_BYTES):
            spans = self._stretches(batch["bytes"])
            yield (
                batch.select(["doc_no", "doc_tag", "origin"])
                .take(spans.row)
                .append_column("key", pa.array(spans.key))
                .append_column("number", pa.array(spans.number, pa.int32()))
                .append_column("repeats", pa.array(spans.repeats, pa.int32()))
            )

    def cut_stretches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield spans with their bytes, skipping those whose number is listed in ``unique``."""
        for batch in split_batches(batches, "bytes", _SLICE_BYTES):
            spans, unique = self._stretches(batch["bytes"]), batch["unique"]
            unique_rows = pc.list_parent_indices(unique).to_numpy()
            unique_span_ids = unique_rows << 32 | unique.flatten().to_numpy()
            is_shared = ~np.isin(spans.row << 32 | spans.number, unique_span_ids)
            spans = TextSpans(*(column[is_shared] for column in spans))
            stops = spans.start + spans.windows + self.length - 1
            yield _rows(
                batch,
                spans.row,
                start=batch["origin"].to_numpy()[spans.row] + spans.start,
                key=spans.key,
                lead=spans.lead,
                repeats=spans.repeats,
                bytes=_slice_texts(
                    batch["bytes"].to_pylist(), spans.row, spans.start, stops
                ),
            )

    def _compare(self, spans: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return duplicate and first-occurrence window masks, indexed by span and anchor offset.

        Sorts the suffixes starting at the anchors and the reversed prefixes before them. Two
        windows match if every longest common prefix (LCP) between them is long enough in both
        sort orders.
        """
        data, span_offsets = get_bytes_and_offsets(spans["bytes"])
        lead = spans["lead"].to_numpy()
        tail = np.diff(span_offsets) - lead
        anchors = span_offsets[:-1] + lead
        window_view = sliding_window_view(np.pad(data, self.length), self.length)
        depth = np.arange(self.length)
        suffixes = window_view[anchors + self.length] * (depth < tail[:, None])
        prefixes = window_view[anchors][:, ::-1] * (depth < lead[:, None])
        order, suffix_lcp = deep_shallow_sort(suffixes)
        prefix_order, prefix_lcp = deep_shallow_sort(prefixes)
        prefix_rank = np.argsort(prefix_order)[order]
        lead = lead[order]
        tail = tail[order]

        is_duplicate, is_first = np.zeros((2, self.offsets, len(order)), bool)
        for offset in range(self.offsets):
            candidates = np.flatnonzero(
                (lead >= offset) & (tail >= self.length - offset)
            )
            suffix_group = np.cumsum(suffix_lcp < self.length - offset)[candidates]
            prefix_group = np.cumsum(prefix_lcp < offset)[prefix_rank[candidates]]
            _, first_indices, inverse, counts = np.unique(
                suffix_group << 32 | prefix_group, True, True, True
            )
            is_duplicate[offset, order[candidates]] = counts[inverse] > 1
            is_first[offset, order[candidates[first_indices]]] = True
        return is_duplicate.T, is_first.T

    def _repeated_ranges(
        self, spans: pa.RecordBatch, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        start, lead, repeats = (
            spans[name].to_numpy() for name in ("start", "lead", "repeats")
        )
        rows, boundaries = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        rows = rows[::2]
        min_offset = boundaries[::2]
        max_offset = boundaries[1::2] - 1
        anchors = (start + lead)[rows]
        periodic_rows = np.flatnonzero(repeats > 1)
        n_windows = pc.binary_length(spans["bytes"]).to_numpy() - self.length + 1
        last_window_starts = [
            anchors - min_offset,
            (start + n_windows * repeats - 1)[periodic_rows],
        ]
        return _rows(
            spans,
            np.concatenate([rows, periodic_rows]),
            start=np.concatenate([anchors - max_offset, start[periodic_rows]]),
            end=np.concatenate(last_window_starts) + self.length,
        )

    def _narrowed(
        self, spans: pa.RecordBatch, window_mask: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Regroup selected windows into spans of ``width`` offsets, keyed by their shared bytes."""
        band_starts = np.arange(0, self.offsets, width)
        rows, band = np.nonzero(
            np.logical_or.reduceat(window_mask, band_starts, axis=1)
        )
        min_offset = band_starts[band]
        max_offset = np.minimum(band_starts[band] + width, self.offsets) - 1
        texts = spans["bytes"].to_pylist()
        lead = spans["lead"].to_numpy()[rows]
        shared_bytes = _slice_texts(
            texts, rows, lead - min_offset, lead - max_offset + self.length
        )
        keys = np.array(
            list(map(xxhash.xxh3_64_intdigest, shared_bytes, min_offset.tolist())),
            np.uint64,
        )
        skipped = np.maximum(lead - max_offset, 0)
        return _rows(
            spans,
            rows,
            start=spans["start"].to_numpy()[rows] + skipped,
            key=keys.view(np.int64),
            lead=lead - skipped,
            repeats=np.ones_like(rows),
            bytes=_slice_texts(texts, rows, skipped, lead - min_offset + self.length),
        )

    def sort(
        self, batches: Iterable[pa.RecordBatch], next_span: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate ranges in spans already sorted by ``key`` and ``slice``.

        When a group has multiple ``slices``, a window's only duplicate may be in another slice.
        Each distinct window is therefore re-emitted once, in a narrower span keyed on more bytes.
        """
        for spans, _ in align_batches_to_groups(batches, ["key", "slice"]):
            is_duplicate, is_first = self._compare(spans)
            yield self._repeated_ranges(spans, is_duplicate)
            if (is_salted := spans["slices"].to_numpy() > 1).any():
                yield self._narrowed(spans, is_first & is_salted[:, None], next_span)
