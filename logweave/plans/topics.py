"""Topic jobs: consuming chosen topics, routing keys to partitions, and
publishing valid access lines as keyed messages."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.access_log import request_fields
from logweave.session import table_path, work_dir
from logweave.sources import topics as tp


def access_source(data_dir: str) -> tp.TopicSource:
    """The access-log record table of a data folder as a topic source."""
    return tp.TopicSource(path=table_path(data_dir, "log_records"))


def consume(spark: SparkSession, source: tp.TopicSource,
            topics: Sequence[str] = tp.ACCESS_TOPICS) -> DataFrame:
    """Distinct records of the chosen topics with text key and payload."""
    recs = tp.distinct_records(tp.read_records(spark, source, topics))
    return tp.decoded(recs).select(*tp.RECORD_COLUMNS)


def topic_consume(spark: SparkSession, data_dir: str,
                  topics: Sequence[str] = tp.ACCESS_TOPICS) -> DataFrame:
    """Records of the access-log topics, each once, from the earliest offset."""
    return consume(spark, access_source(data_dir), topics)


def topic_route_partition(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The partition among ``n`` that each distinct message key is routed to."""
    keys = (tp.read_records(spark, access_source(data_dir))
            .where(F.col("msg_key").isNotNull())
            .select(F.col("msg_key").cast("string").alias("msg_key")).distinct())
    return tp.with_route(keys, "msg_key", n, as_col="route")


def topic_publish(spark: SparkSession, data_dir: str, n: int = 6,
                  sink: tp.TopicSource | None = None,
                  topic: str = "valid-access") -> DataFrame:
    """Publishes every distinct valid access line as a message keyed by its
    domain and routed over ``n`` partitions; returns the messages read back.
    """
    target = sink or tp.TopicSource(path=work_dir(spark, "published"))
    f = F.col("f")
    msgs = request_fields(tp.read_records(spark, access_source(data_dir)),
                          msg_key=f["domain"], value=F.col("value"))
    routed = tp.with_route(msgs, "msg_key", n)
    tp.publish(routed, target, topic)
    return tp.read_published(spark, target, topic)
