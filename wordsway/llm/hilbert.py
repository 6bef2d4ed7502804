"""Compute shifted Hilbert curve keys for randomly projected vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Gaussian projections of a unit vector are standard normal. Outliers are clipped to the edge cells.
_PROJECTION_BOUND = 2.0


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)

    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # Interleaved in this order, the bits form the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """``count`` Hilbert curves, each over ``axes`` projections quantized into ``2**bits`` cells.

    Each curve has its own random projection and grid shift, so neighbours separated by a cell
    boundary on one curve tend to be close on another (Liao et al., 2001).
    """

    count: int = 16
    axes: int = 12
    bits: int = 5
    seed: int = 42

    def __post_init__(self):
        if self.axes * self.bits > 63:
            raise ValueError("A key must fit in 63 bits")

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        rng = np.random.default_rng(self.seed)
        curve_keys = []
        for _ in range(self.count):
            projected = unit_vectors @ rng.standard_normal(
                (unit_vectors.shape[1], self.axes)
            )
            scaled = (
                projected.clip(-_PROJECTION_BOUND, _PROJECTION_BOUND)
                + _PROJECTION_BOUND
            ) / (4 * _PROJECTION_BOUND)
            shifted = scaled + rng.uniform(0, 0.5, self.axes)
            curve_keys.append(
                hilbert_keys((shifted * 2**self.bits).astype(np.int64), self.bits)
            )
        return np.stack(curve_keys, axis=1)
