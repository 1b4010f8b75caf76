"""Message-topic records, read in batch or published.

A topic source is either a Kafka cluster or a Parquet table (file or folder)
holding the broker's columns ``topic, msg_partition, msg_offset, msg_key,
value, msg_time``. Both read into the same columns, so every job downstream
is the same. Redelivered copies share ``(topic, msg_partition, msg_offset)``
and are identical; :func:`distinct_records` keeps one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.routing import route

RECORD_KEY = ["topic", "msg_partition", "msg_offset"]
RECORD_COLUMNS = RECORD_KEY + ["msg_key", "value", "msg_time"]
RECORD_SCHEMA = ("topic string, msg_partition int, msg_offset bigint, msg_key binary, "
                 "value binary, msg_time timestamp")

# The two access-log topics.
ACCESS_TOPICS = ("site-access", "mobile-access")


@dataclass(frozen=True)
class TopicSource:
    """Where records come from: ``path`` of a Parquet record table, or the
    ``bootstrap_servers`` of a Kafka cluster (plus extra ``kafka.*`` options)."""

    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the record columns."""
    return df.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("msg_time"))


def read_records(spark: SparkSession, source: TopicSource,
                 topics: Sequence[str] | None = None) -> DataFrame:
    """All records of the given topics (all topics when None), earliest first."""
    if source.is_kafka:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        return from_kafka_columns(reader.load())
    df = spark.read.parquet(source.path).select(*RECORD_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def decoded(records: DataFrame) -> DataFrame:
    """Key and payload decoded from UTF-8 bytes to text."""
    return records.withColumn("msg_key", F.col("msg_key").cast("string")).withColumn(
        "value", F.col("value").cast("string"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, msg_partition, msg_offset)``.

    Redelivered copies are identical rows, so a plain ``distinct`` (a hash
    aggregate, combined map-side) removes them.
    """
    return records.distinct()


def with_route(df: DataFrame, key: str, n: int, as_col: str = "msg_partition") -> DataFrame:
    """Adds the partition a key is routed to among ``n`` (null for a null key)."""
    return df.withColumn(as_col, route(key, n))


def publish(df: DataFrame, source: TopicSource, topic: str, key: str = "msg_key",
            value: str = "value", partition: str | None = "msg_partition") -> None:
    """Appends rows as text messages to a topic; a rerun publishes again.

    On Kafka the producer waits for the leader's acknowledgement
    (``acks=1``). On a record table the messages are appended as Parquet with
    the record columns, under ``<path>/topic=<topic>``.
    """
    cols = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    if partition:
        cols.append(F.col(partition).alias("partition"))
    out = df.select(*cols)
    if source.is_kafka:
        writer = (out.write.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("kafka.acks", "1")
                  .option("topic", topic))
        for k, v in source.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    (out.select(F.col("key").alias("msg_key"), "value",
                *([F.col("partition").alias("msg_partition")] if partition else []))
        .write.mode("append").parquet(f"{source.path.rstrip('/')}/topic={topic}"))


def read_published(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    """Messages of one topic as ``(msg_key, value, msg_partition)`` text."""
    if source.is_kafka:
        return decoded(read_records(spark, source, [topic])).select(
            "msg_key", "value", "msg_partition")
    return spark.read.parquet(f"{source.path.rstrip('/')}/topic={topic}").select(
        "msg_key", "value", "msg_partition")
