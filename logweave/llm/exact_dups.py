"""Exact duplicates by sorting texts.

Spark samples splitters and deals the texts out by range, so all copies of a text meet in
one range. Each range is sorted on disk, which puts equal texts next to each other, and
neighbours are compared in full. Copies of a text that a sample shows to be very common
are spread over ``SLOTS`` neighbouring ranges, whose finds are added up at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.operators.joins import join_dimension

#: Slots for the copies of a very common text. Each holds about this share of them.
SLOTS = 64
#: A text is very common if one slot of the ids, which is one in SLOTS of all rows, has this many copies.
COMMON = 32
#: Ranges follow this many characters of the texts, then a hash of the whole text, so that
#: splitters stay small and texts that open alike still fall into many ranges.
PREFIX = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", normalise: Column | None = None) -> DataFrame:
    """Groups of equal texts: one row per input row with ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    The row with the smallest (or ``keep="largest"``) id of each group stays.
    ``normalise`` is an expression of the text to compare instead of the text itself,
    such as ``F.lower("text")``. Null texts count as empty ones, so all of them and
    the empty texts form one group. Ids should be unique; rows that share the id that
    stays all stay. A null id stays only if its group has no other.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce(F.col(text_col) if normalise is None else normalise, F.lit(""))
    slot = F.pmod(F.xxhash64(id_col), F.lit(SLOTS))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.substring(text, 1, PREFIX).alias("prefix"),
                       F.xxhash64(text).alias("tail"), slot.alias("part"))
    # One order for all that is asked of a group, so that texts are sorted once.
    ordered = Window.partitionBy("prefix", "tail", "slot", "text").orderBy("id")
    equal = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with Scratch(docs.sparkSession, "exact-dups") as scratch:
        common = scratch.save(rows.where("part = 0").groupBy("tail").agg(F.count("*").alias("seen"))
                              .where(F.col("seen") >= COMMON).select("tail", F.lit(True).alias("common")), "common")
        spread = join_dimension(rows, common, "tail", "left").withColumn("slot", F.when(F.col("common"), F.col("part")))
        # The window needs its keys together, which the range partitioning provides:
        # texts are shuffled once.
        found = scratch.save(
            spread.repartitionByRange("prefix", "tail", "slot")
            .select("id", F.sha2("text", 256).alias("digest"), "slot", best("id").over(equal).alias("best"),
                    F.count("*").over(equal).alias("copies"), F.row_number().over(ordered).alias("place")),
            "sorted", keep=True)
    slots = (found.where("slot IS NOT NULL AND place = 1").groupBy("digest")
             .agg(best("best").alias("best_of_all"), F.sum("copies").alias("copies_of_all")))
    keep_id = F.coalesce("best_of_all", "best", "id")
    return (join_dimension(found, slots, "digest", "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("copies_of_all", "copies").cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256")))
