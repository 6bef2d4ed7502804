"""Word shingles (n-grams), encoded as hashes for sketching or as collision-free ids.

Words are split on ASCII whitespace and compared without normalisation. A text shorter than the
shingle width produces a single shingle containing all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordsway.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    sliding_uint64_view,
    concat_ranges,
    find_run_starts,
    hash_int64,
    counts_to_offsets,
)

_MATRIX_CELLS = 4 * 1024**2


def _pad_short_texts(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts; return the words, shingle start offsets and shingle counts per text."""
    lengths = np.maximum(counts, width)
    padded = np.zeros(lengths.sum(), words.dtype)
    padded[concat_ranges(counts_to_offsets(lengths), counts)] = words
    return (
        padded,
        concat_ranges(counts_to_offsets(lengths), lengths - width + 1),
        lengths - width + 1,
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks and return the hashes and the word count per text."""
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, " " * 8, "")
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.add.reduceat(
        hash_int64(chunks + remaining_bytes * GOLDEN_RATIO_64),
        counts_to_offsets(chunk_counts),
    )
    return hashes, np.diff(np.searchsorted(starts, text_offsets))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes, flattened in text order, and the shingle count per text."""
    words, starts, counts = _pad_short_texts(*_word_hashes(texts), width)
    rolling_hashes = words
    for offset in range(1, width):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + words[offset:]
    return hash_int64(rolling_hashes[starts]), counts


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingle_hashes`, but return collision-free ids instead of hashes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    word_counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    words, starts, counts = _pad_short_texts(
        1 + _dictionary_encode(word_lists.flatten()), word_counts, width
    )
    ids, base = words, int(words.max()) + 1
    for offset in range(1, width):
        if (int(ids.max()) + 1) * base >= 2**63:
            ids = _dictionary_encode(ids)
        ids = ids[:-1] * base + words[offset:]
    return _dictionary_encode(ids[starts]), counts


def exact_overlaps(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set intersection and union sizes for pairs of different texts.

    Both are matrices with one row per index in ``left`` and one column per index in ``right``.
    """
    ids, counts = _shingle_ids(texts, width)
    pair_keys = np.sort(ids * len(texts) + np.repeat(np.arange(len(texts)), counts))
    ids, text_indices = np.divmod(pair_keys[find_run_starts(pair_keys)], len(texts))
    set_sizes = np.bincount(text_indices)

    is_shared = np.bincount(ids) > 1
    text_indices = text_indices[is_shared[ids]]
    columns = (np.cumsum(is_shared) - 1)[ids[is_shared[ids]]]
    intersections = np.zeros((len(left), len(right)), np.int64)
    block_size = max(1, _MATRIX_CELLS // len(texts))
    n_shared = int(is_shared.sum())
    for block_start in range(0, n_shared, block_size):
        start, stop = np.searchsorted(columns, [block_start, block_start + block_size])
        incidence = np.zeros(
            (len(texts), min(block_size, n_shared - block_start)), np.float32
        )
        incidence[text_indices[start:stop], columns[start:stop] - block_start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections, set_sizes[left, None] + set_sizes[right] - intersections
