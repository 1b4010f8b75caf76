"""Near-duplicate documents by fast similarity sketching and exact verification.

1. A document is the set of its distinct shingles (runs of ``shingle`` words, A-Z
   lower-cased). Documents with the same set form one class.
2. Every class gets a sketch of ``bands * rows`` coordinates. In each round every
   shingle is hashed to one coordinate and leaves its hash there; earlier rounds win,
   and after as many rounds as coordinates each further round fills one coordinate
   for certain. Large sets need one or two rounds instead of one per coordinate.
3. Classes that agree on a whole band share a bucket. Two sets of Jaccard similarity s
   agree on no band with probability (1 - s^rows)^bands: 5e-6 at 0.75 by default.
4. Buckets are resolved without listing their pairs. Every member is compared with one
   pivot of its bucket, and linked members merge. Members that still lie apart are
   compared only when they could be similar: what they have in common lies in the
   pivot's set or is new to it, the first is bounded by what each shares with the pivot,
   and the rest must show up as shared new shingles. Edited copies of one text share
   few of those, so a large group costs little more than its size, and no link between
   members of a bucket is missed. Links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.scratch import Scratch
from logweave.llm.word_hashes import blocks, mix, window_hashes, word_hashes
from logweave.operators.joins import join_dimension

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0xD1B54A32D192ED03)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the offsets of each text's.

    A text of fewer than ``size`` words has its whole word sequence as its shingle;
    one without words has none.
    """
    words, offsets = word_hashes(texts, fold_case=True)
    hashes, starts = window_hashes(words, offsets, size)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    counts = np.diff(offsets)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        for n in range(1, size):
            rows = short[counts[short] == n]
            whole, at = window_hashes(words, offsets, n)
            keep = np.isin(at, offsets[rows])
            hashes, owner = np.concatenate([hashes, whole[keep]]), np.concatenate([owner, rows])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """The similarity sketch of every set: one row of ``width`` filled coordinates.

    Coordinates of an empty set stay unfilled (all bits set).
    """
    sizes = np.diff(offsets)
    out = np.full((len(sizes), width), _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flat = out.reshape(-1)
    for turn in range(2 * width):
        drawn = mix(hashes + np.uint64((turn + 1) * int(_STEP) % 2**64))
        if turn < width:
            place = ((drawn >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int64)
            drawn = mix(drawn)
        else:
            place = turn - width
        np.minimum.at(flat, owner * width + place,
                      (np.uint64(turn) << np.uint64(48)) | (drawn >> np.uint64(16)))
        open_sets = (out == _EMPTY).any(axis=1)
        still = open_sets[owner]
        if not still.any():
            break
        hashes, owner = hashes[still], owner[still]
    return out


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in blocks(batch.column(1)):
            hashes, offsets = shingle_sets(batch.column(1)[start:end], size)
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(mix(hashes), out=sums[0, 1:])
            np.cumsum(mix(hashes ^ _STEP), out=sums[1, 1:])
            keys = sums[:, offsets[1:]] - sums[:, offsets[:-1]]
            sketch = sketches(hashes, offsets, bands * rows).reshape(end - start, bands, rows)
            band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), sketch.shape[:2])
            for k in range(rows):
                band = mix(band * _STEP + sketch[:, :, k])
            flat = pa.array(np.ascontiguousarray(band).reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[start:end], pa.array(np.diff(offsets)),
                pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), flat),
            ], ["id", "n", "key1", "key2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in blocks(batch.column(1)):
            hashes, offsets = shingle_sets(batch.column(1)[start:end], size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[start:end],
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))),
            ], ["id", "shingles"])


def _stars(members: DataFrame, candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Every member beside the pivot of each of its buckets: (pivot, id, pivot_n, n, common,
    new), where common counts shared shingles and new has those that the pivot lacks.

    The original of a group of edited copies shares buckets with most others, so the pivot
    is the member with most company.
    """
    pivots = (members.join(candidates, "id").groupBy("bucket")
              .agg(F.max_by("id", F.struct("company", "id")).alias("pivot")))
    pairs = members.join(pivots, "bucket").where("id != pivot").select("pivot", "id").distinct()
    new = F.array_except("member.shingles", "centre.shingles")
    return (pairs.join(sets.alias("centre"), F.col("pivot") == F.col("centre.id"))
            .join(sets.alias("member"), pairs["id"] == F.col("member.id"))
            .select("pivot", pairs["id"], F.size("centre.shingles").alias("pivot_n"),
                    F.size("member.shingles").alias("n"), new.alias("new"))
            .withColumn("common", F.col("n") - F.size("new")))


def _apart(stars: DataFrame, joined: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of members of one star that lie in different components and could be similar.

    Similar sets of n and m shingles have at least need = percent * (n + m) / (100 + percent)
    in common. Of these, at most the smaller ``common`` lie in the pivot's set.
    """
    placed = (stars.join(joined.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    split = placed.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_stars = scratch.save(placed.join(split.where("low < high").select("pivot"), "pivot"), "open")

    # Of the new shingles that a pair shares, all others are at least as frequent in the star
    # as the rarest. ``left`` counts those of a set from each shingle on, so at the rarest one
    # both sets must have enough left. Frequent shingles, which many share, seldom do.
    news = scratch.save(open_stars.select(
        "pivot", "id", "n", "common", "component", F.explode("new").alias("shingle")), "news")
    shared = (news.groupBy("pivot", "shingle")
              .agg(F.count("*").alias("owners"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("pivot", "shingle", "owners"))
    order = Window.partitionBy("pivot", "id").orderBy(F.desc("owners"), F.desc("shingle"))
    news = scratch.save(news.join(shared, ["pivot", "shingle"]).withColumn("left", F.row_number().over(order))
                        .where(f"100 * (left + common) >= {percent} * n"), "shared")
    need = f"{percent} * (x.n + y.n) <= {100 + percent} *"
    differ = f"x.component != y.component AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    # x is the smaller set, whose partners are at least as large.
    x, y = news.where(f"{100 + percent} * (left + common) >= {2 * percent} * n").alias("x"), news.alias("y")
    by_new = (x.join(y, F.expr(
        f"x.pivot = y.pivot AND x.shingle = y.shingle AND x.n <= y.n AND {differ} "
        f"AND {need} (least(x.left, y.left) + least(x.common, y.common))"))
              .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))

    # Pairs that may have enough in common inside the pivot's set alone. One of the two isn't
    # similar to the pivot, so the other is smaller than the pivot, within a range of sizes.
    most = F.floor((100 + percent) * F.col("common") / percent).cast("int") - F.col("n")
    least = F.ceil(percent * F.col("n") / 100).cast("int")
    sizes = (open_stars.drop("new").where(f"100 * common < {percent} * (n + pivot_n - common)")
             .where(most >= least).withColumn("size", F.explode(F.sequence(least, most))))
    x, y = sizes.alias("x"), open_stars.drop("new").alias("y")
    inside = (x.join(y, F.expr(f"x.pivot = y.pivot AND x.size = y.n AND {differ} AND {need} least(x.common, y.common)"))
              .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))
    return by_new.union(inside).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Components of documents linked by similar shingle sets.

    Two documents are linked when the intersection of their sets is at least
    ``percent`` hundredths of the union. Returns one row per input row: ``id_col``,
    ``n_shingles`` (set size), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether the row is that smallest one).

    Null texts and texts without words have an empty set and are linked with nothing.
    Ids should be unique and not null: rows that share an id are one document in two
    versions, which link to each other's partners. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    with Scratch(spark, "near-dups") as scratch:
        signed = scratch.save(source.mapInArrow(
            lambda batches: _signatures(batches, shingle, bands, rows),
            f"id {kind}, n long, key1 long, key2 long, bands array<long>"), "signatures")
        classes = scratch.save(
            signed.where("n > 0").groupBy("key1", "key2", "n")
            .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.min_by("bands", "id").alias("bands")),
            "classes")
        filed = classes.select(F.explode("bands").alias("bucket"), F.col("rep").alias("id"))
        shared = scratch.save(
            filed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
        members = scratch.save(join_dimension(filed, shared, "bucket"), "members")
        candidates = scratch.save(members.groupBy("id").agg(F.sum("size").alias("company")), "candidates")
        sets = scratch.save(
            join_dimension(source, candidates.select("id"), "id").select("id", "text").mapInArrow(
                lambda batches: _sets(batches, shingle), f"id {kind}, shingles array<long>"), "sets")

        stars = scratch.save(_stars(members, candidates, sets), "stars")
        links = (stars.where(f"100 * common >= {percent} * (n + pivot_n - common)")
                 .select(F.col("pivot").alias("a"), F.col("id").alias("b")))
        pairs = scratch.save(_apart(stars, connected_components(links, scratch), percent, scratch), "pairs")
        common = F.size(F.array_intersect("left.shingles", "right.shingles"))
        union = F.size("left.shingles") + F.size("right.shingles") - common
        found = (pairs.join(sets.alias("left"), F.col("a") == F.col("left.id"))
                 .join(sets.alias("right"), F.col("b") == F.col("right.id"))
                 .where(100 * common >= percent * union).select("a", "b"))
        joined = connected_components(links.union(found), scratch).withColumnRenamed("node", "rep")
        labelled = classes.select("key1", "key2", "n", "rep").join(joined, "rep", "left")
        groups = labelled.select("key1", "key2", "n", F.coalesce("component", "rep").alias("component"))
        return scratch.save(
            signed.select("id", "n", "key1", "key2").join(groups, ["key1", "key2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")), "result", keep=True)
