"""Deterministic hash-based sampling that depends only on a row's key and a seed.

Unlike ``rand``, results are unaffected by partitioning, row order or task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# P(X <= k) for X ~ Poisson(1). The truncated tail has probability mass below 1e-13.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def key_digest(key_col: str, seed: int = SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``, reproducible in any other SQL engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def key_bucket(key_col: str, num_buckets: int, seed: int = SEED) -> Column:
    """Return the first eight hex digits of :func:`key_digest`, modulo ``num_buckets``."""
    hash_value = F.conv(F.substring(key_digest(key_col, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (hash_value % num_buckets).cast("int")


def uniform_draw(key_col: str, seed: int = SEED) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 11) / float(2**53)


def bootstrap_count(key_col: str, seed: int = SEED) -> Column:
    """Return how many times a row occurs in a bootstrap sample, drawn from Poisson(1)."""
    draw = uniform_draw(key_col, seed)
    return F.size(
        F.filter(F.lit(list(POISSON_CDF)), lambda cdf_value: cdf_value <= draw)
    )
