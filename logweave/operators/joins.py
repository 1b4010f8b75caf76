"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task (rows).
BROADCAST_MAX_ROWS = 1_000_000


def join_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str] | str,
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Joins ``facts`` to ``dim``, broadcasting ``dim`` only when a count shows
    it has at most ``max_rows`` rows.

    Larger dimensions are joined by a shuffle on the keys, where adaptive
    execution splits hot keys of the fact side.
    """
    rows = dim.count()
    side = F.broadcast(dim) if rows <= max_rows else dim
    return facts.join(side, on, how)
