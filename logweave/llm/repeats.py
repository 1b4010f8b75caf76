"""Removal of passages that occur elsewhere, by prefix-partitioned suffix trees.

A suffix starts at every word. All leaves below a suffix-tree node of depth ``window``
start with the same ``window`` words, so the nodes at least that deep and with two or
more leaves are the repeats to remove. The tree is never held as a whole:

1. Documents with the same word sequence are folded; one of them stands for all.
2. Every run of ``window`` words is named by its rarest-looking short gram (the one
   with the smallest hash). A repeated run has a gram that is chosen in two places, so
   suffixes whose gram is chosen once can't lie below a deep node and are left out.
3. The other suffixes are dealt out by prefix. The prefix is short for rare grams and
   longer for frequent ones, so that common openings split into groups of about the
   same size. Equal runs have equal grams and so always meet in one group.
4. Spark sorts each group on disk; its deep nodes are the stretches of neighbours with
   the same path from the root. Paths are 64-bit hashes. A run that is repeated within
   one block of documents is found there and sent on once, so a passage that most
   documents share doesn't gather in one group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.scratch import Scratch
from logweave.llm.word_hashes import blocks, mix, span_hashes, window_hashes, word_hashes
from logweave.operators.joins import join_dimension

#: Words in the grams that name a run.
GRAM = 8
#: Prefix lengths in words, and how often a gram may occur for each but the last.
PREFIXES = ((12, 1_000), (20, 100_000), (28, 10_000_000))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def run_grams(grams: np.ndarray, starts: np.ndarray, run_starts: np.ndarray, span: int) -> np.ndarray:
    """For each run, the index of its gram with the smallest hash (the first if tied).

    ``span`` is the number of grams in a run.
    """
    best, width = np.arange(len(grams)), 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(grams[left] <= grams[right], left, right)
        width += step
    return best[np.searchsorted(starts, run_starts)]


def _runs(texts: pa.Array, window: int):
    """Word hashes and offsets, and of every run: its start, its gram's place and hash."""
    words, offsets = word_hashes(texts)
    grams, gram_starts = window_hashes(words, offsets, GRAM)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = (np.flatnonzero(owner[: len(words) - window + 1] == owner[window - 1:])
              if len(words) >= window else np.empty(0, np.int64))
    chosen = run_grams(grams, gram_starts, starts, window - GRAM + 1) if len(starts) else starts
    return words, offsets, owner, starts, gram_starts[chosen], grams[chosen]


def _profiles(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in blocks(batch.column(1)):
            words, offsets, owner, _, places, grams = _runs(batch.column(1)[start:end], window)
            keys = [span_hashes(x, offsets[:-1], offsets[1:]).view(np.int64) for x in (words, mix(words))]
            places, first = np.unique(places, return_index=True)
            bounds = np.searchsorted(places, offsets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[start:end], pa.array(np.diff(offsets)), *map(pa.array, keys),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams[first].view(np.int64))),
            ], ["id", "n_words", "key1", "key2", "grams"])


def _suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Suffixes that may lie below a deep node: (prefix, path, id, start).

    Input columns: id, text, grams that occur in several places and their levels. A
    start of -1 stands for a run that was already found to be repeated.
    """
    for batch in batches:
        for low, high in blocks(batch.column(1)):
            part = batch.slice(low, high - low)
            words, offsets, owner, starts, _, grams = _runs(part.column(1), window)
            shared = np.asarray(part.column(2).flatten()).view(np.uint64)
            shared, first = np.unique(shared, return_index=True)
            if not len(shared):
                continue
            levels = np.asarray(part.column(3).flatten())[first]
            at = np.minimum(np.searchsorted(shared, grams), len(shared) - 1)
            may = shared[at] == grams
            starts, level = starts[may], levels[at[may]]
            paths = span_hashes(words, starts, starts + window)
            sizes = np.array([n for n, _ in PREFIXES] + [window])[level]
            prefixes = span_hashes(words, starts, starts + np.minimum(sizes, window))
            _, first, group, count = np.unique(paths, return_index=True, return_inverse=True, return_counts=True)
            again = count[group] > 1
            again_first = first[count > 1]
            doc = owner[starts]
            place = starts - offsets[doc]
            # Repeats within the block: their places, and one mark for each path.
            for rows, found, mark in ((np.flatnonzero(~again), False, False), (np.flatnonzero(again), True, False),
                                      (again_first, False, True)):
                if len(rows):
                    keys = prefixes[rows] if not found else mix(rows.astype(np.uint64))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys.view(np.int64)),
                        pa.array(paths[rows].view(np.int64), mask=np.full(len(rows), found)),
                        part.column(0).take(pa.array(doc[rows])),
                        pa.array(np.full(len(rows), -1) if mark else place[rows], pa.int32()),
                    ], ["prefix", "path", "id", "start"])


def _deep_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves below nodes with two or more leaves, from suffixes in sorted order."""
    held, joined = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        rows = table.to_batches()[0]
        found = np.asarray(rows.column(1).is_null())
        paths = np.asarray(rows.column(1).fill_null(0))
        start = np.asarray(rows.column(3))
        same = np.zeros(len(paths) + 1, bool)
        same[1:-1] = (paths[1:] == paths[:-1]) & ~found[1:] & ~found[:-1]
        same[0] = joined
        deep = (found | same[1:] | same[:-1])[:-1]
        held, joined = rows.slice(len(paths) - 1), bool(same[-2])
        yield rows.select(["id", "start"]).filter(pa.array(np.append(deep & (start[:-1] >= 0), False)))
    if held is not None and (joined or held.column(1)[0].as_py() is None) and held.column(3)[0].as_py() >= 0:
        yield held.select(["id", "start"])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated runs cover; ``whole`` removes all words."""
    for batch in batches:
        texts, counts = [], []
        for value, whole, starts in zip(batch.column(1), batch.column(2), batch.column(3)):
            text = (value.as_py() or "").encode()
            spans = [m.span() for m in _WORD.finditer(text)]
            cover = np.zeros(len(spans) + 1, np.int64)
            if whole.as_py():
                cover[0] = 1
            else:
                at = np.asarray(starts.values)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + window, -1)
            out = np.cumsum(cover)[:-1] > 0
            edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0))
            pieces, done = [], 0
            for first, last in zip(edges[::2], edges[1::2]):
                pieces.append(text[done:spans[first][0]])
                done = spans[last - 1][1]
            pieces.append(text[done:])
            texts.append(b"".join(pieces).decode())
            counts.append((len(spans), int(out.sum())))
        total, removed = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()),
             pa.array(removed, pa.int64())], ["row", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Texts without the passages of ``window`` words or more that start anywhere else.

    Every word covered by such a run goes, in all its places, the first included; white
    space between the words that stay is left as it is. Runs are judged on the input.
    Returns the columns of ``docs`` with the shortened text, and ``n_words`` and
    ``n_removed`` (words before and removed; columns of these names are replaced).

    Null texts have no words and stay null. Ids must be unique and not null.
    ``window`` is at least 8.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    level = sum(((F.col("places") > most).cast("int") for _, most in PREFIXES), F.lit(0))
    with Scratch(spark, "repeats") as scratch:
        profiles = scratch.save(source.mapInArrow(
            lambda batches: _profiles(batches, window),
            f"id {kind}, n_words long, key1 long, key2 long, grams array<long>"), "profiles")
        long_ones = profiles.where(F.col("n_words") >= window)
        texts = ["n_words", "key1", "key2"]
        first = long_ones.groupBy(*texts).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        copied = first.where("copies > 1")
        whole = scratch.save(join_dimension(long_ones.select("id", *texts), copied.drop("id"), texts)
                             .select("id"), "copies")
        extra = join_dimension(whole, copied.select("id"), "id", "left_anti")
        filed = (join_dimension(long_ones.select("id", "grams"), extra, "id", "left_anti")
                 .select("id", F.explode("grams").alias("gram")))
        shared = scratch.save(filed.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1")
                              .select("gram", level.alias("level")), "grams")
        marked = scratch.save(join_dimension(filed.distinct(), shared, "gram").groupBy("id").agg(
            F.collect_list("gram").alias("grams"), F.collect_list("level").alias("levels")), "marked")
        suffixes = join_dimension(source, marked.select("id"), "id").join(marked, "id").select(
            "id", "text", "grams", "levels").mapInArrow(
            lambda batches: _suffixes(batches, window), f"prefix long, path long, id {kind}, start int")
        leaves = (suffixes.repartition("prefix").sortWithinPartitions("prefix", "path")
                  .mapInArrow(_deep_leaves, f"id {kind}, start int"))
        cuts = scratch.save(
            leaves.withColumn("whole", F.lit(False))
            .union(whole.select("id", F.lit(None).cast("int"), F.lit(True)))
            .groupBy("id").agg(F.max("whole").alias("whole"), F.collect_list("start").alias("starts")),
            "cuts", keep=True)

    # One column holds the row as it came, so that no name can clash.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    touched = cuts.select("id")
    changed = join_dimension(rows, touched, "id").join(cuts, "id").select("row", "text", "whole", "starts")
    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    changed = changed.mapInArrow(lambda batches: _cut(batches, window), schema)
    same = join_dimension(rows, touched, "id", "left_anti").select(
        "row", "text", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        F.lit(0).cast("long"))
    own = {text_col: "text", "n_words": "n_words", "n_removed": "n_removed"}
    names = [*docs.columns, *(n for n in ("n_words", "n_removed") if n not in docs.columns)]
    return changed.union(same).select(
        *(F.col(own[n]).alias(n) if n in own else F.col("row")[n].alias(n) for n in names))
