"""Exact top-k cosine similarity search between a block of queries and a block of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

MATCH_COLUMNS = "query_id long, vec_id long, score double"
# Well above the floating-point error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-10
_CELLS_PER_BATCH = 1024**2


class Vectors(NamedTuple):
    """Double-precision vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Vectors:
        """Build from ``vec_id`` and ``embedding``, rescaling losslessly by a power of two."""
        flat = batch["embedding"].flatten().to_numpy().astype(np.float64)
        values = flat.reshape(batch.num_rows, -1)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]


def top_k_matches(
    queries: Vectors, block: Vectors, k: int, mask: np.ndarray | bool = True
) -> pa.RecordBatch:
    """Return ``MATCH_COLUMNS`` for each query's top ``k`` within ``mask``, excluding self-matches.

    A matrix product selects the candidates. Its rounding error depends on a vector's position in
    the block, so candidates are rescored pairwise to give identical vectors identical scores.
    """
    mask = mask & (queries.ids[:, None] != block.ids)
    approx_scores = np.where(mask, queries.units() @ block.units().T, -np.inf)
    kth = -min(k, len(block.ids))
    cutoff = (
        np.partition(approx_scores, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
    )
    rows, columns = np.nonzero(mask & (approx_scores >= cutoff))

    scores = np.empty(len(rows))
    step = max(1, _CELLS_PER_BATCH // block.values.shape[1])
    for chunk in (slice(start, start + step) for start in range(0, len(rows), step)):
        scores[chunk] = (
            queries.values[rows[chunk]] * block.values[columns[chunk]]
        ).sum(axis=1)
    scores /= queries.norms[rows] * block.norms[columns]

    order = np.lexsort((block.ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    matches = [queries.ids[rows[top_k]], block.ids[columns[top_k]], scores[top_k]]
    return pa.record_batch(matches, names=["query_id", "vec_id", "score"])
