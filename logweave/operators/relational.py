"""Relational helpers: SQL over named frames, shared aggregates served to
several filters, and bounded previews."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None,
            **tables: DataFrame) -> DataFrame:
    """Runs Spark SQL where ``{name}`` refers to the frame passed as ``name``
    and ``:param`` to a value in ``args``, bound rather than spliced in."""
    return spark.sql(text, args=dict(args or {}), **tables)


def fan_out(df: DataFrame, conditions: Mapping[str, Column]) -> dict[str, DataFrame]:
    """Caches ``df`` once and returns one filtered frame per condition.

    For several reports cut from one aggregate; the caller unpersists ``df``
    when done.
    """
    shared = df.cache()
    return {name: shared.where(cond) for name, cond in conditions.items()}


def preview(df: DataFrame, n: int = 20, order: Sequence[Column | str] = (),
            show: bool = True) -> DataFrame:
    """The first ``n`` rows of a global order (any ``n`` rows without one),
    printed when ``show``; only ``n`` rows per task are moved."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    first = df.orderBy(*cols).limit(n) if cols else df.limit(n)
    if show:
        first.show(n, truncate=80)
    return first
