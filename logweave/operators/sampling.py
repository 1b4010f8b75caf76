"""Deterministic Bernoulli sampling keyed on record identity.

``DataFrame.sample`` draws per row position, so its result depends on how the
input is split into tasks. Hashing a record's key with a seed gives every
record its own fixed uniform draw: the same seed and input give the same
sample on any cluster layout, and copies of a record share the draw.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 2 ** 53


def uniform_draw(keys: Sequence[str], seed: int) -> Column:
    """A number in ``[0, 1)`` fixed by the key columns and the seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(_MANTISSA)) / F.lit(float(_MANTISSA))


def keyed_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose key draw is below ``fraction`` (each key kept independently)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_draw(keys, seed) < F.lit(fraction))
