"""NumPy and Arrow helpers for executor-side processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a uint64 using SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND
    return mixed ^ (mixed >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each ``(start, count)`` pair."""
    return np.repeat(starts - counts_to_offsets(counts), counts) + np.arange(
        counts.sum()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buf, data = texts.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        offsets = [
            *find_run_starts(counts_to_offsets(sizes) // max_bytes),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(offsets)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing when the row or byte limit is reached."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= max_rows or num_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans multiple batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            find_run_starts(*(batch[key].to_numpy() for key in keys)), batch.num_rows
        )

    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = get_group_offsets(batch)[:-1]
        pending_group = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending_group is not None:
        yield pending_group, get_group_offsets(pending_group)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
