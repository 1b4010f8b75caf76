"""Streams must not lose records or keep deleted rows: late partitions, restarts under
another start position, deletions that empty a table, intervals split over batches.
All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from logweave.sources import topics as tp
from logweave.streaming import jobs, sinks
from logweave.streaming import sources as src

NOON = dt.datetime(2025, 6, 1, 12)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, tp.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _record(part, offset, hours=0):
    return ("site-access", part, offset, None, bytearray(b"x"), NOON - dt.timedelta(hours=hours))


def _copy(spark, folder, target, ckpt, start="earliest"):
    stream = src.topic_stream(spark, tp.TopicSource(path=folder), start=start, max_per_batch=10, checkpoint=ckpt)
    sinks.drain(jobs.start_topic_copy(src.distinct_records(stream), target, ckpt))
    return sorted((r["msg_partition"], r["msg_offset"]) for r in spark.read.parquet(target).collect())


def test_a_partition_hours_behind_loses_nothing_and_copies_count_once(spark, tmp_path):
    folder, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _land(spark, folder, [_record(0, k) for k in range(3)])
    _copy(spark, folder, target, ckpt)
    _land(spark, folder, [_record(1, k, hours=5) for k in range(3)] + [_record(0, 1)])
    assert _copy(spark, folder, target, ckpt) == [(p, k) for p in (0, 1) for k in range(3)]


def test_a_restart_with_latest_goes_on_after_a_first_run_from_earliest(spark, tmp_path):
    folder, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _land(spark, folder, [_record(0, k) for k in range(3)])
    _copy(spark, folder, target, ckpt)
    _land(spark, folder, [_record(0, k) for k in range(3, 6)])
    assert _copy(spark, folder, target, ckpt, start="latest") == [(0, k) for k in range(6)]


def test_kafka_positions_name_every_partition(spark):
    frame = spark.createDataFrame([("a", 1, 7)], "topic string, msg_partition int, offset bigint")
    for positions in ({("a", 1): 7}, frame):
        assert json.loads(src.kafka_offsets(positions, {"a": 3})) == {"a": {"0": -2, "1": 7, "2": -2}}


def test_an_empty_newest_version_wins(spark, tmp_path):
    table, state = str(tmp_path / "table"), sinks.VersionedState(str(tmp_path / "state"), "k string")
    rows = spark.createDataFrame([("cart",)], "k string")
    for n, df in enumerate((rows, rows.where("false"))):
        sinks.write_batch(df, table, n)
        state.write(df, n)
    assert sinks.latest_snapshot(spark, table).count() == 0
    assert state.latest(spark).count() == 0


def test_an_interval_over_two_batches_has_one_row_per_word(spark, tmp_path):
    folder, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for k in range(2):
        (spark.createDataFrame([(k, NOON, "a b")], "seq bigint, arrived timestamp, value string")
         .coalesce(1).write.mode("append").parquet(folder))
    sinks.drain(jobs.start_batch_word_count(src.line_stream(spark, folder, max_files_per_batch=1), target, ckpt))
    assert sorted((r["word"], r["count"]) for r in jobs.interval_word_counts(spark, target).collect()) == [
        ("a", 2), ("b", 2)]


def test_keys_of_all_records_are_kept_on_disk(spark, tmp_path):
    folder, target, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    _land(spark, folder, [_record(0, k) for k in (0, 1, 1)])
    query = jobs.start_topic_copy(src.distinct_records(src.topic_stream(spark, tp.TopicSource(path=folder))), target, ckpt)
    sinks.drain(query)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all(any(name.startswith("rocksdb") for name in state["customMetrics"]) for state in states)
    assert spark.read.parquet(target).count() == 2
