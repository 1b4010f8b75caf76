"""Packing of documents into sequences of fixed length by the sum-of-squares rule.

Every document, or piece of a long one, goes where the sum of the squared numbers of
open sequences per fill level becomes smallest. That keeps sequences of all levels at
hand, so later pieces find a gap they fill exactly. Pieces are dealt into groups of
about ``GROUP_PIECES``, packed apart; a group leaves a handful of gaps at its end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.scratch import Scratch
from logweave.llm.tokens import encoded

GROUP_PIECES = 50_000


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; lengths are from 1 to ``size``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at = [[] for _ in range(size)]
    count = np.zeros(size + 1, np.int64)
    made = 0
    # Long pieces first: the short ones then fill what is left.
    for k in np.argsort(-lengths, kind="stable"):
        n = int(lengths[k])
        level = 0
        if n < size:
            # Change of the sum for a sequence at each level. Full ones don't count.
            change = count[n:] - count[: size - n + 1]
            change[-1] = -count[size - n]
            change[:-1] += 1
            change[count[: size - n + 1] == 0] = size * len(lengths)
            change[0] = count[n]
            level = size - n - int(np.argmin(change[::-1]))
        if level:
            sequence[k] = open_at[level].pop()
            count[level] -= 1
        else:
            sequence[k] = made
            made += 1
        offset[k] = level
        if level + n < size:
            open_at[level + n].append(sequence[k])
            count[level + n] += 1
    return sequence, offset


def _cut(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None, size: int) -> Iterator[pa.RecordBatch]:
    for keys, texts in encoded(batches, path, end_id):
        rows = []
        for k, ids in enumerate(texts):
            first = len(ids) % size or min(len(ids), size)
            bounds = [0, *range(first, len(ids) + 1, size)] if len(ids) else [0]
            rows += [(k, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                     for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        owner, piece, start, length, crc = (np.array(x, np.int64) for x in (zip(*rows) if rows else [()] * 5))
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(owner)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
            ["id", "piece", "start", "length", "ids_crc32"])


def _pack(table: pa.Table, size: int) -> pa.Table:
    sequence, offset = sum_of_squares(table["length"].to_numpy(), size)
    group = table["group"].to_numpy()
    return (table.drop_columns(["group"]).append_column("sequence_id", pa.array((group << 32) + sequence))
            .append_column("offset", pa.array(offset)))


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 1024, end_id: int | None = 2) -> DataFrame:
    """Place all documents in sequences of at most ``size`` tokens.

    Only longer documents are cut, into pieces of ``size`` tokens of which the first may
    be shorter. Returns per piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens of
    its document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its place there, without
    gaps from 0).

    ``end_id`` closes every document, null and empty texts too; without it those have no
    piece. Rows that share an id are packed as documents of their own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    with Scratch(docs.sparkSession, "packing") as scratch:
        cut = scratch.save(source.mapInArrow(lambda batches: _cut(batches, tokenizer, end_id, size), columns),
                           "pieces", keep=True)
        groups = max(1, round(cut.count() / GROUP_PIECES))
        return (cut.withColumn("group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
                .groupBy("group").applyInArrow(lambda table: _pack(table, size), f"{columns}, sequence_id long, offset long")
                .withColumnRenamed("id", id_col))
