"""Records of a file-backed topic are taken once, in batches within the cap, and the table
they go to can be merged while it is in use. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import threading

import pytest

from logweave.functions import access_log as al
from logweave.sources import topics as tp
from logweave.streaming import jobs, sinks
from logweave.streaming import sources as src

NOON = dt.datetime(2025, 6, 1, 12)
LINE = ('shop.test 10.0.0.{k} - - [0{day}/Jun/2025:23:59:0{k} +0800] "GET / HTTP/1.1" "http://shop.test/" 200 5 "-" '
        '"agent" "-" "CN" "1" "Town"')


def _records(keys, value=b"x"):
    return [("site-access", part, offset, None, bytearray(value), NOON) for part, offset in keys]


def _taken(intake, spark, rows, batch_id):
    batches = intake.batches(spark.createDataFrame(rows, tp.RECORD_SCHEMA).repartition(3), batch_id)
    return [(number, sorted((r["msg_partition"], r["msg_offset"]) for r in batch.collect())) for number, batch in batches]


def test_writes_of_a_batch_run_side_by_side(spark):
    meet = threading.Barrier(2, timeout=20)
    assert sorted(sinks.at_once(spark, meet.wait, meet.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        sinks.at_once(spark, lambda: 1, lambda: 1 // 0)


def test_positions_of_an_interrupted_first_start_are_written_again(spark, tmp_path):
    folder, ckpt = str(tmp_path / "topic"), tmp_path / "ckpt"
    spark.createDataFrame(_records([(0, 1)]), tp.RECORD_SCHEMA).write.parquet(folder)
    (ckpt / "start" / "_temporary").mkdir(parents=True)
    stream = src.topic_stream(spark, tp.TopicSource(path=folder), checkpoint=str(ckpt))
    sinks.drain(jobs.start_topic_copy(stream, str(tmp_path / "out"), str(ckpt)))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def _rows(table, spark):
    return sorted((r["msg_offset"], r["ip"], str(r["day"])) for r in table.read(spark).collect())


def test_old_snapshots_and_states_go(spark, tmp_path):
    state = sinks.VersionedState(str(tmp_path), "k int")
    for n in range(7):
        state.write(spark.createDataFrame([(n,)], "k int"), n)
    assert sorted(p.name for p in tmp_path.glob("v=*")) == [f"v={n}" for n in range(7 - sinks.KEPT_VERSIONS, 7)]
    assert state.latest(spark).first()["k"] == 6


def test_lines_are_parsed_once_for_all_batches_of_a_large_delivery(spark, tmp_path, monkeypatch):
    planned, parse = [], al.is_valid_line
    monkeypatch.setattr(al, "is_valid_line", lambda value: planned.append(value) or parse(value))
    topic, ckpt = str(tmp_path / "topic"), str(tmp_path / "ckpt")
    rows = [r for k in range(9) for r in _records([(0, k)], LINE.format(k=k, day=1).encode() if k % 3 else b"not a line")]
    spark.createDataFrame(rows + rows[:2], tp.RECORD_SCHEMA).coalesce(1).write.parquet(topic)
    table, bad, audit = jobs.request_table(str(tmp_path / "requests")), str(tmp_path / "bad"), str(tmp_path / "audit")
    stream = src.topic_stream(spark, tp.TopicSource(path=topic), max_per_batch=2, checkpoint=ckpt)
    sinks.drain(jobs.start_access_log_ingest(stream, table, bad, audit, ckpt, cap=2))
    assert len(planned) == 1
    assert [k for k, _, _ in _rows(table, spark)] == [1, 2, 4, 5, 7, 8]
    assert sorted((r["msg_offset"], r["value"]) for r in spark.read.parquet(bad).collect()) == [
        (k, "not a line") for k in (0, 3, 6)]
    assert sorted((r["from_offset"], r["records"]) for r in spark.read.parquet(audit).collect()) == [
        (0, 2), (2, 2), (4, 2), (6, 2), (8, 1)]
