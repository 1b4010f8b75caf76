"""Token ids on disk: one small compressed frame per document, with an offset index.

A store is a folder of three Parquet tables, which Spark commits whole and reads from
any file system:

* ``dictionary``: one row with the zstandard dictionary that all frames share, its
  SHA-256, and the width of an id in bytes.
* ``segments``: about ``SEGMENT_TOKENS`` ids per row. ``frames`` holds the documents'
  frames one after another, ``offsets`` where each begins, ``doc_ids`` and ``counts``
  whose it is and how many ids it has. Rows name the hash of their dictionary.
* ``shards``: how many ids come before each shard (the segments of one task).

Documents lie in ascending order of id. To read one, find its segment by ``first_id``
and ``last_id``, whose ranges Parquet keeps, and decompress its frame alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.tokens import encoded, encoder

SEGMENT_TOKENS = 1_000_000
#: The dictionary is trained on the first SAMPLE_CHARS characters of at most SAMPLE_DOCS
#: documents, those with the smallest hash of their id.
SAMPLE_DOCS, SAMPLE_CHARS = 1_000, 2_000
DICTIONARY_BYTES = 64 << 10


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for serialised id arrays; too few samples to train on are used as
    they are, and none give an empty dictionary."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _segments(batches: Iterator[pa.RecordBatch], path: str, end_id: int | None, width: str, dictionary: bytes,
              kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    name = hashlib.sha256(dictionary).hexdigest()
    shard, start = TaskContext.get().partitionId(), 0
    held = 0
    ids, counts, frames = [], [], []

    def segment() -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, frames)]).tolist()
        row = {"shard": shard, "start": start, "n_tokens": sum(counts), "first_id": ids[0], "last_id": ids[-1],
               "doc_ids": ids, "counts": counts, "offsets": offsets, "dictionary": name, "frames": b"".join(frames)}
        types = {"first_id": kind, "last_id": kind, "doc_ids": pa.list_(kind), "counts": pa.list_(pa.int64()),
                 "offsets": pa.list_(pa.int64()), "shard": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], list(row))

    for keys, texts in encoded(batches, path, end_id):
        for key, tokens in zip(keys.to_pylist(), texts):
            ids.append(key)
            counts.append(len(tokens))
            frames.append(press.compress(tokens.astype(width).tobytes()))
            held += len(tokens)
            if held >= SEGMENT_TOKENS:
                yield segment()
                start, held = start + held, 0
                ids, counts, frames = [], [], []
    if ids:
        yield segment()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int | None = 0) -> None:
    """Encode whole texts and write them as a new store at ``path``.

    ``tokenizer`` is the path of a byte-level BPE file, the same on every machine.
    ``end_id`` closes every document. Null texts are empty. Documents that share an id
    lie next to each other in no fixed order; null ids come first.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    arrow_kind = source.select("id").limit(0).toArrow().schema.field("id").type
    small = encoder(tokenizer).vocabulary_size <= 1 << 16 and (end_id or 0) < 1 << 16
    width = "<u2" if small else "<u4"
    # The last hash is found first, so that tasks send few texts to the driver, not SAMPLE_DOCS each.
    order = F.xxhash64("id").alias("order")
    last = source.select(order).orderBy("order").limit(SAMPLE_DOCS).agg(F.max("order")).first()[0]
    sample = (source.select(order, F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .where((F.col("order") <= F.lit(last)) & F.col("text").isNotNull())
              .orderBy("order", "text").limit(SAMPLE_DOCS).collect())
    ids = encoder(tokenizer).encode(pa.array([row["text"] for row in sample], pa.string()))
    dictionary = train_dictionary([x.astype(width).tobytes() for x in ids])
    (source.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(lambda batches: _segments(batches, tokenizer, end_id, width, dictionary, arrow_kind),
                 f"shard int, start long, n_tokens long, first_id {kind}, last_id {kind}, doc_ids array<{kind}>, "
                 "counts array<long>, offsets array<long>, dictionary string, frames binary")
     .write.parquet(f"{path}/segments"))
    spark = docs.sparkSession
    # One row per task that wrote: the window sees a few thousand rows at most.
    (spark.read.parquet(f"{path}/segments").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
     .withColumn("before", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"))
     .write.parquet(f"{path}/shards"))
    (spark.range(1).select(F.lit(hashlib.sha256(dictionary).hexdigest()).alias("sha256"),
                           F.lit(bytearray(dictionary)).alias("content"), F.lit(width).alias("width"))
     .coalesce(1).write.parquet(f"{path}/dictionary"))


def _documents(batches: Iterator[pa.RecordBatch], dictionary: bytes, name: str, width: str) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for k in range(batch.num_rows):
            start, keys, counts, offsets, used, frames = (batch.column(c)[k] for c in range(6))
            if used.as_py() != name:
                raise ValueError(f"segment was written with dictionary {used}, the store has {name}")
            counts, offsets, data = np.asarray(counts.values), offsets.as_py(), memoryview(frames.as_buffer())
            starts = start.as_py() + np.cumsum(counts) - counts
            for low in range(0, len(counts), 256):
                high = min(low + 256, len(counts))
                ids = [np.frombuffer(press.decompress(data[a:b]), width).astype("<u4").tobytes()
                       for a, b in zip(offsets[low:high], offsets[low + 1:high + 1])]
                yield pa.RecordBatch.from_arrays(
                    [keys.values[low:high], pa.array(starts[low:high]), pa.array(counts[low:high]), pa.array(ids, pa.binary())],
                    ["id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a store: ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    about = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, name, width = bytes(about["content"]), about["sha256"], about["width"]
    segments = spark.read.parquet(f"{path}/segments")
    kind = segments.schema["first_id"].dataType.simpleString()
    shards = spark.read.parquet(f"{path}/shards").select("shard", "before")
    return (segments.join(F.broadcast(shards), "shard")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "counts", "offsets", "dictionary", "frames")
            .mapInArrow(lambda batches: _documents(batches, dictionary, name, width),
                        f"id {kind}, start long, n_tokens long, ids binary")
            .withColumnRenamed("id", id_col))
