"""Ordering and ranking: global sorts, top-k, top-n per group, ranked lists.

Ties are broken by a last ascending key supplied by the caller, so ranks are
deterministic. Per-group ranking filters directly on ``row_number`` so Spark
plans a ``WindowGroupLimit``: each task keeps only the best ``n`` rows of a
group before the shuffle, which also bounds the work for a hot group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Global sort (a range-partitioned shuffle)."""
    return df.orderBy(*_cols(order))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a global order with a 1-based rank.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: every task keeps
    its own best ``k`` rows, so only ``k`` rows per task move.
    """
    best = df.orderBy(*_cols(order)).limit(k)
    w = Window.orderBy(*_cols(order))
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows of every group with a 1-based ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= n)


def top_n_per_named_group(df: DataFrame, key: str, order: Sequence[Column | str],
                          n: int, rank_col: str = "rank") -> DataFrame:
    """Like :func:`top_n_per_group` over one key, leaving out rows whose key is null.

    The null check is a flag filtered above the window. A filter on the key
    itself would be pushed below the window and any aggregate grouped by a
    column the key is computed from, and so evaluate the key's expression on
    every input row.
    """
    flagged = df.withColumn("_named", F.col(key).isNotNull())
    ranked = top_n_per_group(flagged, [key], order, n, rank_col)
    return ranked.where(F.col("_named")).drop("_named")


def collect_ranked(ranked: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   rank_col: str = "rank", as_col: str = "top") -> DataFrame:
    """One row per group holding its ranked rows as a list ordered by rank.

    Apply after a top-n filter, so each list is bounded by ``n``.
    """
    item = F.struct(F.col(rank_col).alias(rank_col), *[F.col(c) for c in cols])
    return ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias(as_col))


def first_distinct(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` distinct records of a global ascending order, with a 1-based position.

    Copies of a record are identical rows sharing ``keys``, and the columns ``order``
    must include ``keys`` so copies sit next to each other. Only these columns are
    ranked: every task keeps its best ``n`` distinct records (a per-task top-n cannot miss
    a global winner), so ``n`` narrow rows per task are shuffled. The ``n`` winners are
    then looked up in the table, so payloads are never sorted.
    """
    # Dense rank inside a task counts distinct records (copies tie on order);
    # the filter becomes a partial WindowGroupLimit that runs before the
    # exchange, so each task ships at most n distinct records.
    candidates = (df.select(*order).withColumn("_task", F.spark_partition_id())
                  .withColumn("_drank", F.dense_rank().over(
                      Window.partitionBy("_task").orderBy(*order)))
                  .where(F.col("_drank") <= n)
                  .drop("_task", "_drank"))
    best = candidates.distinct().orderBy(*order).limit(n)
    best = best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(pos_col),
                       *(F.col(k).alias(f"_key_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    # At most n rows are broadcast. Copies are identical, so a plain distinct drops them.
    return df.join(F.broadcast(best), same).select(*df.columns, pos_col).distinct()
