"""Streaming sources: text lines, tables landing as files, and topics.

A file-backed feed is a folder that new Parquet files land in; each
micro-batch takes the next files in arrival order. A topic is either a Kafka
subscription or such a folder of record files with the broker's columns.
"""

from __future__ import annotations

import json
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import keep_state_on_disk, path_exists
from logweave.sources import topics as tp


def file_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the files landing in ``path``, oldest files first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(path)


def line_stream(spark: SparkSession, path: str | None = None, host: str | None = None,
                port: int | None = None, max_files_per_batch: int | None = None,
                schema: str = "seq bigint, arrived timestamp, value string",
                fmt: str = "parquet") -> DataFrame:
    """An unbounded feed of text lines: files landing in ``path`` (Parquet
    with ``schema``, or with ``fmt="text"`` plain text files, one ``value`` per
    line), or a socket at ``host:port`` (column ``value``)."""
    if host is not None:
        return (spark.readStream.format("socket").option("host", host)
                .option("port", port).load())
    if fmt == "text":
        return file_stream(spark, path, "value string", max_files_per_batch, fmt="text")
    return file_stream(spark, path, schema, max_files_per_batch)


def _positions_frame(spark: SparkSession, positions) -> DataFrame:
    if isinstance(positions, DataFrame):
        return positions.select("topic", F.col("msg_partition").cast("int"),
                                F.col("offset").cast("bigint"))
    rows = [(t, int(p), int(o)) for (t, p), o in dict(positions).items()]
    return spark.createDataFrame(rows, "topic string, msg_partition int, offset bigint")


def kafka_offsets(positions, partitions: Mapping[str, int] | None = None) -> str:
    """Start positions as Kafka's ``startingOffsets`` text.

    ``positions`` is a mapping or a frame as in :func:`start_positions`. Kafka needs every
    partition of the subscription: ``partitions`` gives their number per topic, and those
    without a position start at the earliest offset (-2).
    """
    spec: dict = {topic: {str(k): -2 for k in range(n)} for topic, n in (partitions or {}).items()}
    if isinstance(positions, DataFrame):
        # One row per partition.
        positions = {(r["topic"], r["msg_partition"]): r["offset"] for r in positions.collect()}
    for (topic, part), off in dict(positions).items():
        spec.setdefault(topic, {})[str(part)] = int(off)
    return json.dumps(spec)


def start_positions(spark: SparkSession, source: tp.TopicSource, start,
                    saved_at: str) -> DataFrame:
    """The start offset per ``(topic, msg_partition)`` of a file-backed topic.

    ``start`` is ``"earliest"`` (no filter), ``"latest"`` (one past the last
    offset present now), or positions as a mapping ``{(topic, partition):
    offset}`` or a frame ``(topic, msg_partition, offset)``. The positions are
    saved under ``saved_at`` (inside the query's checkpoint) the first time, and
    the saved ones are used on every restart, so saved progress wins over a
    changed ``start``. "earliest" is saved as a table without rows. Partitions not listed start at the earliest offset.
    """
    # A first start that was interrupted may have left a folder without positions.
    if path_exists(spark, saved_at + "/_SUCCESS"):
        return spark.read.parquet(saved_at)
    if start == "earliest":
        current = _positions_frame(spark, {})
    elif start == "latest":
        current = tp.read_records(spark, source).groupBy("topic", "msg_partition").agg(
            (F.max("msg_offset") + 1).alias("offset"))
    else:
        current = _positions_frame(spark, start)
    current.write.mode("overwrite").parquet(saved_at)
    return spark.read.parquet(saved_at)


def topic_stream(spark: SparkSession, source: tp.TopicSource,
                 topics: Sequence[str] | None = None, start="earliest",
                 max_per_batch: int | None = None, checkpoint: str | None = None,
                 partitions: Mapping[str, int] | None = None) -> DataFrame:
    """Records of the chosen topics as a stream with the record columns.

    Kafka: ``subscribe`` to the topics, ``startingOffsets`` from ``start``
    (with the number of ``partitions`` per topic; only used on the first start; the checkpoint's offsets win afterwards)
    and ``maxOffsetsPerTrigger`` as the per-batch cap. File-backed topics: one
    record file per batch at most when a cap is given (files are written as
    segments no larger than the cap), and start positions applied as a
    filter through a broadcast of one row per partition.
    """
    if source.is_kafka:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        if isinstance(start, str):
            reader = reader.option("startingOffsets", start)
        else:
            reader = reader.option("startingOffsets", kafka_offsets(start, partitions))
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return tp.from_kafka_columns(reader.load())
    files = 1 if max_per_batch else None
    stream = file_stream(spark, source.path, tp.RECORD_SCHEMA, files)
    if topics:
        stream = stream.where(F.col("topic").isin(list(topics)))
    if not isinstance(start, str) or start != "earliest" or checkpoint:
        if checkpoint is None:
            raise ValueError("start positions on a file-backed topic need a checkpoint")
        positions = start_positions(spark, source, start, checkpoint.rstrip("/") + "/start")
        stream = (stream.join(F.broadcast(positions), ["topic", "msg_partition"], "left")
                  .where(F.col("offset").isNull() | (F.col("msg_offset") >= F.col("offset")))
                  .drop("offset"))
    return stream


def distinct_records(stream: DataFrame) -> DataFrame:
    """Drops redelivered copies of a record, however late they come.

    Copies share ``(topic, msg_partition, msg_offset)``. The keys of all records stay in
    the state store, so a partition may lag behind the others by any time without losing
    records. The state grows with the topic, so the session's state store is set to RocksDB,
    which holds it on disk; a Kafka subscription never delivers an offset twice and should
    skip this step.
    """
    keep_state_on_disk(stream.sparkSession)
    return stream.dropDuplicates(tp.RECORD_KEY)
