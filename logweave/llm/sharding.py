"""Documents placed in as few shards of a fixed capacity as they need, copies together.

Documents with the same text form a group that no shard boundary may cut. Groups are taken
by falling size, each into the shard with the least room that still holds it. Groups of one
size can stand for each other, so the driver only sees how many groups have each size, and
places whole runs of them; sizes are rounded up to four digits or so, which bounds that list
whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.operators.joins import join_dimension

#: Bits of a group's size that count; the rest is rounded up, by 0.1% at most.
SIZE_BITS = 11
#: Parts in which the rows of one shard, or the groups of one size, are numbered.
SLICES = 1024
#: Groups with more rows than this aren't joined by a shuffle, which would bring them into one task.
LARGE_GROUP = 1000
#: How closely the smallest capacity for a number of shards is found, as a share of it.
CLOSENESS = 1 / 4096


class _Node:
    __slots__ = ("above", "below", "key", "rank")

    def __init__(self, key: tuple[int, int], rank: float):
        self.key, self.rank, self.below, self.above = key, rank, None, None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The part of a tree before a key, and the rest."""
    if node is None:
        return None, None
    if node.key < key:
        node.above, rest = _split(node.above, key)
        return node, rest
    rest, node.below = _split(node.below, key)
    return rest, node


def _join(low: _Node | None, high: _Node | None) -> _Node | None:
    """One tree of two, where all of ``low`` comes before ``high``."""
    if low is None or high is None:
        return low or high
    if low.rank > high.rank:
        low.above = _join(low.above, high)
        return low
    high.below = _join(low, high.below)
    return high


class OpenShards:
    """Shards by the room they have left, in a search tree that random ranks keep balanced."""

    def __init__(self):
        self._root, self._rank = None, Random(0).random

    def add(self, room: int, shard: int) -> None:
        low, high = _split(self._root, (room, shard))
        self._root = _join(_join(low, _Node((room, shard), self._rank())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, shard) of the shard with the least room of at least ``size``."""
        low, high = _split(self._root, (size, -1))
        first = high
        while first is not None and first.below is not None:
            first = first.below
        if first is not None:
            _, high = _split(high, (first.key[0], first.key[1] + 1))
        self._root = _join(low, high)
        return first and first.key


def best_fit(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Place groups, given as (size, number of groups) by falling size.

    Returns runs of groups as (first group, shard), in the order of the sizes, and the number
    of shards. A shard that took a group has even less room after it, so it is also the
    tightest for the next groups of that size, as long as they fit. A group above the
    capacity gets a shard of its own.
    """
    rooms, runs, shards, first = OpenShards(), [], 0, 0
    for size, count in sizes:
        while count:
            found = rooms.take_tightest(size)
            if found is None:
                found, shards = (max(capacity, size), shards), shards + 1
            room, shard = found
            placed = min(count, room // size)
            runs.append((first, shard))
            rooms.add(room - placed * size, shard)
            first, count = first + placed, count - placed
    return runs, shards


def smallest_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """The smallest capacity, but for CLOSENESS, with which ``shards`` shards are enough."""
    low, high = 0, sum(size * count for size, count in sizes)
    while high - low > max(1, high * CLOSENESS):
        middle = (low + high) // 2
        if best_fit(sizes, middle)[1] <= shards:
            high = middle
        else:
            low = middle
    return high


def _numbered(rows: DataFrame, group: str, column: str, *order: str) -> DataFrame:
    """``rows`` with ``column``, their numbers from 0 without gaps in each ``group``.

    Rows are numbered in slices, so that a group may hold any share of them.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(group, "slice").count().select(
        group, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order)) - 1
    return (join_dimension(sliced.withColumn("within", place), starts, [group, "slice"])
            .withColumn(column, (F.col("first") + F.col("within")).cast("long")).drop("slice", "first", "within"))


def _rounded_up(size: str) -> Column:
    """The size with all but its first SIZE_BITS bits rounded up."""
    unit = F.expr(f"shiftleft(1L, greatest(length(bin({size})) - {SIZE_BITS}, 0))")
    return (F.ceil(F.col(size) / unit) * unit).cast("long")


def place_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """The shard of every document, and its place there.

    A document's size is that of its text in bytes plus ``overhead``. With a ``capacity``, as
    few shards as best-fit-decreasing needs are filled up to it. With a number of ``shards``,
    the capacity is the smallest for which they are enough, so that their sizes come out near
    equal, except for shards that hold one group above the average.

    Returns ``id_col``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0
    without gaps in each shard), one row per row of ``docs``, also where ids repeat or are
    null. A null text counts as empty. Few documents may leave shards empty; none give no rows.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either a number of shards or a capacity")
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    with Scratch(spark, "sharding") as scratch:
        rows = scratch.save(docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest")), "rows")
        groups = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.sum("size").alias("bytes"))
        groups = scratch.save(groups.withColumn("rounded", _rounded_up("bytes")), "groups")
        sizes = sorted(map(tuple, groups.groupBy("rounded").count().collect()), reverse=True)
        runs, _ = best_fit(sizes, capacity or smallest_capacity(sizes, shards))
        firsts, homes = (np.array(part, dtype=np.int64) for part in (zip(*runs) if runs else ([], [])))
        by_size = dict(zip((size for size, _ in sizes), np.cumsum([0] + [count for _, count in sizes]).tolist()))

        def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = batch["place"].to_numpy() + np.array([by_size[s] for s in batch["rounded"].to_pylist()], dtype=np.int64)
                home = homes[np.searchsorted(firsts, place, side="right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [batch["digest"], batch["copies"], pa.array(home, pa.int32())], ["digest", "copies", "shard"])

        placed = scratch.save(_numbered(groups, "rounded", "place", "digest").select(
            "digest", "copies", "rounded", "place").mapInArrow(
                with_shard, "digest binary, copies long, shard int"), "placed")
        large, small = placed.where(F.col("copies") > LARGE_GROUP), placed.where(F.col("copies") <= LARGE_GROUP)
        homes_of = join_dimension(rows, large.drop("copies"), "digest", "left")
        rest = homes_of.where("shard IS NULL").drop("shard").join(small.drop("copies"), "digest")
        found = scratch.save(homes_of.where("shard IS NOT NULL").unionByName(rest), "homes", keep=True)
        return _numbered(found, "shard", "slot", "digest", "id").select(
            F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
