"""Streaming jobs: ingestion, word counts, topic audits, running reports and
keyed state. Every job takes its source stream and the folders for its
output and checkpoint, and returns the started query; batch and streaming
share the transforms of :mod:`logweave.plans`.
"""

from __future__ import annotations

import logging
import sys
from typing import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from logweave.functions import access_log as al
from logweave.functions.text import tokens
from logweave.functions.web import ip_number
from logweave.operators import keyed_state as ks
from logweave.operators.range_join import range_lookup
from logweave.plans.access_log import seven_columns, sorted_out
from logweave.sources import topics as tp
from logweave.streaming import sinks
from logweave.streaming.intake import Intake
from logweave.streaming.log_table import LogTable

log = logging.getLogger(__name__)

# Placeholder sequence number for state carried into a batch: before any command.
_BEFORE_ALL = -(2 ** 63)


# --- text ---------------------------------------------------------------------

def ingest_lines(lines: DataFrame, target: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Appends every line to a table, exactly once across restarts."""
    return sinks.start_append(lines, target, checkpoint, trigger)


def running_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Streaming ``(word, count)`` since the start (state kept per word)."""
    return (lines.select(F.explode(tokens(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def start_running_word_count(lines: DataFrame, target: str, checkpoint: str,
                             col: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Emits the complete word-count table after every batch."""
    return sinks.start_snapshots(running_word_counts(lines, col), target, checkpoint, trigger)


def start_batch_word_count(lines: DataFrame, target: str, checkpoint: str,
                           interval_seconds: int = 20, time_col: str = "arrived",
                           col: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch on its own, keyed by the start of the
    interval the lines arrived in; a retried batch overwrites its output."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_seconds(
            F.floor(F.unix_seconds(time_col) / interval_seconds) * interval_seconds)
        counts = (batch.select(start.alias("batch_start"), F.explode(tokens(col)).alias("word"))
                  .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))
        sinks.write_batch(counts, target, batch_id)

    return sinks.start_batches(lines, per_batch, checkpoint, trigger=trigger)


def interval_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts that :func:`start_batch_word_count` wrote, one row per interval and
    word also when an interval's lines came in several micro-batches."""
    return (sinks.all_batches(spark, target).groupBy("batch_start", "word")
            .agg(F.sum("count").alias("count")))


# --- topics -------------------------------------------------------------------

def start_topic_copy(records: DataFrame, target: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Appends each distinct record, key and payload decoded, to a table."""
    out = tp.decoded(records).select(*tp.RECORD_COLUMNS)
    return sinks.start_append(out, target, checkpoint, trigger)


def start_publish(stream: DataFrame, sink: tp.TopicSource, topic: str, checkpoint: str,
                  key: str = "msg_key", value: str = "value",
                  partition: str | None = "msg_partition",
                  trigger: dict | None = None) -> StreamingQuery:
    """Publishes a stream as text messages to a topic: Kafka with the
    leader's acknowledgement, or Parquet files under ``<path>/topic=<topic>``."""
    cols = [F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value")]
    if partition:
        cols.append(F.col(partition).alias("partition"))
    out = stream.select(*cols)
    if sink.is_kafka:
        writer = (out.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", sink.bootstrap_servers)
                  .option("kafka.acks", "1").option("topic", topic)
                  .option("checkpointLocation", checkpoint))
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    renamed = out.withColumnRenamed("key", "msg_key")
    if partition:
        renamed = renamed.withColumnRenamed("partition", "msg_partition")
    return sinks.start_append(renamed, f"{sink.path.rstrip('/')}/topic={topic}", checkpoint,
                              trigger)


def intake_of(checkpoint: str, cap: int | None = None) -> Intake:
    """The records that the stream with this checkpoint has taken, and takes next."""
    return Intake(f"{checkpoint.rstrip('/')}/taken", cap)


def audit_rows(batch: DataFrame, batch_id: int) -> DataFrame:
    """Records taken per topic partition in one batch, and their offset range."""
    return (batch.groupBy("topic", "msg_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("msg_offset").alias("from_offset"),
                 (F.max("msg_offset") + 1).alias("until_offset"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def start_batch_audit(records: DataFrame, target: str, checkpoint: str, cap: int | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Writes, for every batch of at most ``cap`` records and every partition, the distinct
    records consumed and the offset range ``[from_offset, until_offset)`` they covered."""
    intake = intake_of(checkpoint, cap)

    def per_batch(micro_batch: DataFrame, batch_id: int) -> None:
        # Only the keys are counted, so nothing else is read.
        for number, batch in intake.batches(micro_batch.select(*tp.RECORD_KEY), batch_id):
            sinks.write_batch(audit_rows(batch, number).drop("batch_id"), target, number)

    return sinks.start_batches(records, per_batch, checkpoint, trigger=trigger)


def start_capped_copy(records: DataFrame, target: str, audit: str, checkpoint: str, cap: int,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copies each distinct record, key and payload decoded, in batches of at most ``cap``
    records, with audit rows as in :func:`start_batch_audit`."""
    intake = intake_of(checkpoint, cap)

    def per_batch(micro_batch: DataFrame, batch_id: int) -> None:
        spark = micro_batch.sparkSession
        for number, batch in intake.batches(micro_batch, batch_id):
            sinks.at_once(
                spark,
                lambda: sinks.write_batch(audit_rows(batch, number).drop("batch_id"), audit, number),
                lambda: sinks.write_batch(tp.decoded(batch).select(*tp.RECORD_COLUMNS), target, number))

    return sinks.start_batches(records, per_batch, checkpoint, trigger=trigger)


def start_topic_word_count(records: DataFrame, target: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running word counts over the decoded payloads (malformed lines too)."""
    lines = records.select(F.col("value").cast("string").alias("value"))
    return start_running_word_count(lines, target, checkpoint, "value", trigger)


def valid_requests(records: DataFrame) -> DataFrame:
    """Decoded records with the parsed struct ``f``, valid lines only."""
    return al.with_fields(tp.decoded(records).where(al.is_valid_line("value")))


def start_domain_hits(records: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running valid requests per domain; each batch emits changed domains."""
    counts = (valid_requests(records).groupBy(F.col("f")["domain"].alias("domain"))
              .agg(F.count(F.lit(1)).alias("hits")))
    return sinks.start_changelog(counts, target, checkpoint, "update", trigger)


def start_province_hits(records: DataFrame, ranges: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running valid requests per client province (null when unlocated).

    The range table is static and joined through the bucketed range join, so
    each micro-batch is a stream-static hash join.
    """
    reqs = valid_requests(records).select(ip_number(F.col("f")["ip"]).alias("ip_num"))
    located = range_lookup(reqs, ranges, "ip_num", "start_ip", "end_ip", ["province"], "left")
    counts = located.groupBy("province").agg(F.count(F.lit(1)).alias("hits"))
    return sinks.start_changelog(counts, target, checkpoint, "update", trigger)


def request_table(path: str) -> LogTable:
    """The table of request rows that :func:`start_access_log_ingest` fills, by day at +0800."""
    return LogTable(path, al.log_day(al.log_time(F.expr("substring(time, 2, length(time) - 2)"))))


def start_access_log_ingest(records: DataFrame, target: LogTable, quarantine: str, audit: str,
                            checkpoint: str, cap: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Ingests access-log records, each once: valid lines to the request table (delimiters
    kept), malformed lines to the quarantine, and one audit row per batch and partition with
    the distinct records taken and their offset range. No batch has more than ``cap`` records.
    """
    intake = intake_of(checkpoint, cap)

    def per_batch(micro_batch: DataFrame, batch_id: int) -> None:
        spark = micro_batch.sparkSession
        # Planning the parse of a line takes longer than writing a batch.
        for number, batch in intake.batches(micro_batch, batch_id, sorted_out):
            requests = batch.where("valid").drop("valid", "malformed")
            rejects = batch.where("not valid").select(*tp.RECORD_KEY, F.col("malformed").alias("value"))
            counts = audit_rows(batch, number).drop("batch_id")
            counted, *_ = sinks.at_once(
                spark,
                counts.collect,
                lambda: sinks.write_batch(counts, audit, number),
                lambda: target.write(requests, number),
                lambda: sinks.write_batch(rejects, quarantine, number))
            for r in counted:
                log.info("batch %d %s/%d: %d records, offsets [%d, %d)", number, r.topic,
                         r.msg_partition, r.records, r.from_offset, r.until_offset)

    return sinks.start_batches(records, per_batch, checkpoint, trigger=trigger)


def start_batch_preview(records: DataFrame, target: str, checkpoint: str, n: int = 20,
                        trigger: dict | None = None) -> StreamingQuery:
    """Shows the first ``n`` parsed rows of every batch on the console, and
    keeps them in ``target`` for inspection."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = seven_columns(batch).orderBy(*tp.RECORD_KEY).limit(n)
        first.show(n, truncate=60)
        sinks.write_batch(first, target, batch_id)

    return sinks.start_batches(records, per_batch, checkpoint, trigger=trigger)


# --- key-value state ------------------------------------------------------------

def start_kv_latest(cmds: DataFrame, target: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keeps the last SET or DEL per key in the state store; each batch emits
    the changed keys. Read the table with :func:`kv_latest_table`."""
    writes = ks.string_writes(cmds)
    last = writes.groupBy("key").agg(F.max(F.struct("seq", "op", "arg")).alias("w")).select(
        "key", F.col("w")["seq"].alias("seq"), F.col("w")["op"].alias("op"),
        F.col("w")["arg"].alias("value"))
    return sinks.start_changelog(last, target, checkpoint, "update", trigger)


def kv_latest_table(spark, target: str) -> DataFrame:
    """Current ``(key, value, seq)``; keys deleted last are left out."""
    latest = sinks.latest_rows(spark, target, ["key"], ["seq", "op", "value"])
    return latest.where(F.col("op") == "SET").select("key", "value", "seq")


CART_STATE_SCHEMA = "cart string, item string, qty bigint"
SCORE_STATE_SCHEMA = "board string, member string, score double"


def start_cart_state(cmds: DataFrame, state_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Folds cart commands batch by batch into a versioned state table.

    The previous version enters the fold as ``HSET`` commands placed before
    every new command, so a cart DEL or item HDEL in the batch removes carried
    items, and increments continue from carried quantities.
    """
    state = sinks.VersionedState(state_dir, CART_STATE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = state.read(spark, batch_id - 1).select(
            "cart", "item", F.lit(_BEFORE_ALL).cast("bigint").alias("seq"),
            F.lit("HSET").alias("op"), F.col("qty").alias("n"))
        events = ks.cart_events(batch).unionByName(carried)
        state.write(ks.fold_carts(events), batch_id)

    return sinks.start_batches(cmds, per_batch, checkpoint, trigger=trigger)


def start_leaderboard(cmds: DataFrame, state_dir: str, top_dir: str, checkpoint: str,
                      k: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Keeps board scores in a versioned state table and writes every board's
    top ``k`` after each batch."""
    state = sinks.VersionedState(state_dir, SCORE_STATE_SCHEMA)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = state.read(spark, batch_id - 1).select(
            "board", "member", F.lit(_BEFORE_ALL).cast("bigint").alias("seq"),
            F.lit("ZINCRBY").alias("op"), F.col("score").alias("delta"))
        scores = ks.fold_scores(ks.score_events(batch).unionByName(carried))
        state.write(scores, batch_id)
        top = ks.leaders(state.read(spark, batch_id), 0, k - 1)
        sinks.write_batch(top, top_dir, batch_id)

    return sinks.start_batches(cmds, per_batch, checkpoint, trigger=trigger)


# --- user-defined keyed fold ------------------------------------------------------

FoldFn = Callable[[tuple, list, object], object]


def keyed_fold(stream: DataFrame, keys: Sequence[str], value_col: str, fn: FoldFn,
               key_schema: str, state_type: str) -> DataFrame:
    """Applies ``fn(key, new_values, old_state) -> new_state`` per key and
    micro-batch, keeping the state in the state store.

    Only keys with new values are emitted, as ``(*keys, state)`` rows; a sink
    that keeps the latest row per key holds the current state of every key.
    ``old_state`` is None for a new key.
    """
    out_schema = f"{key_schema}, state {state_type}"
    state_schema = f"state {state_type}"
    # Ship the fold function's module by value, so Python workers need not
    # have this package installed.
    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        cloudpickle.register_pickle_by_value(module)

    def apply(key, batches, group_state):
        values: list = []
        for pdf in batches:
            values.extend(pdf[value_col].tolist())
        old = group_state.get[0] if group_state.exists else None
        new = fn(key, values, old)
        group_state.update((new,))
        row = {k: [v] for k, v in zip(keys, key)}
        row["state"] = [new]
        yield pd.DataFrame(row)

    return stream.groupBy(*keys).applyInPandasWithState(
        apply, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)


def add_to_total(key, values, old):
    """Fold for running totals: old total (0 when new) plus the new values."""
    return float(old or 0.0) + float(sum(values))


def start_member_scores(cmds: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Running score per (board, member) through :func:`keyed_fold`; DEL is
    ignored. Read with :func:`member_scores_table`."""
    incr = ks.score_events(cmds).where(F.col("op") == "ZINCRBY").select(
        "board", "member", "delta")
    folded = keyed_fold(incr, ["board", "member"], "delta", add_to_total,
                        "board string, member string", "double")
    return sinks.start_changelog(folded, target, checkpoint, "update", trigger)


def member_scores_table(spark, target: str) -> DataFrame:
    latest = sinks.latest_rows(spark, target, ["board", "member"], ["state"])
    return latest.select("board", "member", F.col("state").alias("score"))
