"""Deep-shallow string sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when strings differ early but slow on long common prefixes, so it stops
at a shallow depth. Each group of remaining ties is sorted with a blind trie, which inspects only
the positions where its strings branch.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from wordsway.llm.arrays import concat_ranges, counts_to_offsets

SHALLOW_BYTES = 48


def multikey_quicksort(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the row sort order of a matrix and the ``(start, stop)`` of each run of equal rows.

    Each group is partitioned three ways around a pivot symbol, and only the equal partition
    advances to the next symbol. This step is vectorized across all unsorted groups.
    """
    num_rows, max_depth = symbols.shape
    order, ties = np.arange(num_rows), []
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while True:
        tied = (sizes > 1) & (depths == max_depth)
        ties += zip(starts[tied].tolist(), (starts + sizes)[tied].tolist())
        unsorted = (sizes > 1) & ~tied
        if not unsorted.any():
            return order, ties
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        current = symbols[rows, depths[group_ids]]
        pivots = current[counts_to_offsets(sizes) + rng.integers(sizes)][group_ids]
        partition_ids = 3 * group_ids + (current >= pivots) + (current > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(counts, axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()


def blind_trie_sort(strings: Iterable[tuple[int, bytes]]) -> list[int]:
    """Sort ``(index, string)`` pairs of equal-length strings by string and return the indices.

    An internal node is ``[bit, zeros, ones]`` and records only the bit at which its subtrees
    differ. An insertion follows those bits to a leaf, then finds the branching bit with one full
    comparison. A leaf holds a string, encoded as an integer, and the indices where it occurs.
    """
    root = [None]
    for index, string in strings:
        value, node = int.from_bytes(string), root[0]
        if node is None:
            root[0] = (value, [index])
            continue
        while type(node) is list:
            node = node[1 + (value >> node[0] & 1)]
        if node[0] == value:
            node[1].append(index)
            continue
        bit = (value ^ node[0]).bit_length() - 1
        parent = root
        side = 0
        while type(node := parent[side]) is list and node[0] > bit:
            parent, side = node, 1 + (value >> node[0] & 1)
        leaf = (value, [index])
        parent[side] = [bit, node, leaf] if value >> bit & 1 else [bit, leaf, node]

    sorted_indices = []
    stack = root if root[0] else []
    while stack:
        if type(node := stack.pop()) is list:
            stack += node[2], node[1]
        else:
            sorted_indices += node[1]
    return sorted_indices


def deep_shallow_sort(
    strings: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order of a byte matrix and its longest common prefix (LCP) array."""
    num_rows, width = strings.shape
    prefix_len = min(shallow_bytes, width) // 8 * 8
    symbols = (
        np.ascontiguousarray(strings[:, :prefix_len]).view(">u8").astype(np.uint64)
    )
    order, ties = multikey_quicksort(symbols)

    rows = order.tolist()
    tails = strings[:, prefix_len:].tobytes()
    tail_len = width - prefix_len
    for start, stop in ties:
        group = [
            (row, tails[row * tail_len : (row + 1) * tail_len])
            for row in rows[start:stop]
        ]
        rows[start:stop] = blind_trie_sort(group)

    order = np.array(rows, np.int64)
    mismatches = np.ones((num_rows, width + 1), bool)
    np.not_equal(strings[order[1:]], strings[order[:-1]], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)
