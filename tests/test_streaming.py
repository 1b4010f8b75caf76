"""Streaming jobs on small hand-made feeds: per-batch and running counts,
restarts from a checkpoint, keyed state across batches, and topic start
positions."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from logweave.sources import topics as tp
from logweave.streaming import jobs, sinks
from logweave.streaming import sources as src

TEXT = "seq bigint, arrived timestamp, value string"
KV = "seq bigint, ts timestamp, cmd string, key string, field string, arg string"
T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def land(spark, folder, rows, schema):
    """Adds one file to a feed folder, newer than every file already there."""
    before = set(glob.glob(os.path.join(folder, "*.parquet")))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    newest = max([time.time()] + [os.path.getmtime(f) for f in before]) + 1
    for f in set(glob.glob(os.path.join(folder, "*.parquet"))) - before:
        os.utime(f, (newest, newest))


def lines(start_seq, second, *values):
    return [(start_seq + i, T0 + dt.timedelta(seconds=second), v) for i, v in enumerate(values)]


def run(query):
    sinks.drain(query, 300)


def test_word_counts_per_batch_running_and_after_restart(spark, tmp_path):
    feed, ckpt, per, ckpt2, running = (str(tmp_path / n) for n in
                                       ("feed", "c1", "per", "c2", "running"))
    land(spark, feed, lines(1, 0, "a b a"), TEXT)
    land(spark, feed, lines(2, 40, "b c"), TEXT)
    stream = src.line_stream(spark, feed, max_files_per_batch=1)
    run(jobs.start_batch_word_count(stream, per, ckpt, 20))
    batches = sinks.all_batches(spark, per).collect()
    second = {(r.word, r["count"]) for r in batches if r.batch_id == 1}
    assert second == {("b", 1), ("c", 1)}

    run(jobs.start_running_word_count(src.line_stream(spark, feed, max_files_per_batch=1),
                                      running, ckpt2))
    assert {tuple(r) for r in sinks.latest_snapshot(spark, running).collect()} == {
        ("a", 2), ("b", 2), ("c", 1)}
    # Restart on the same checkpoint after one more line arrives.
    land(spark, feed, lines(3, 80, "a"), TEXT)
    run(jobs.start_running_word_count(src.line_stream(spark, feed, max_files_per_batch=1),
                                      running, ckpt2))
    assert {tuple(r) for r in sinks.latest_snapshot(spark, running).collect()} == {
        ("a", 3), ("b", 2), ("c", 1)}


def test_ingest_survives_restart_without_loss_or_repeats(spark, tmp_path):
    feed, ckpt, table = (str(tmp_path / n) for n in ("feed", "ckpt", "table"))
    # Made-up lines, including empty and all-space ones that must stay as they are.
    land(spark, feed, lines(1, 0, "x", "", "  "), TEXT)
    run(jobs.ingest_lines(src.line_stream(spark, feed, max_files_per_batch=1), table, ckpt))
    land(spark, feed, lines(4, 5, " y "), TEXT)
    run(jobs.ingest_lines(src.line_stream(spark, feed, max_files_per_batch=1), table, ckpt))
    got = sorted((r.seq, r.value) for r in spark.read.parquet(table).collect())
    assert got == [(1, "x"), (2, ""), (3, "  "), (4, " y ")]


def kv_rows(*cmds):
    return [(s, T0 + dt.timedelta(seconds=s), c, k, f, a) for s, c, k, f, a in cmds]


RECORD_ROWS = [("t1", p, o, None, f"v{p}{o}".encode(), T0 + dt.timedelta(seconds=o))
               for p in (0, 1) for o in range(5)]


def test_topic_start_positions_and_saved_positions_win(spark, tmp_path):
    folder = str(tmp_path / "topic")
    land(spark, folder, RECORD_ROWS, tp.RECORD_SCHEMA)
    source = tp.TopicSource(path=folder)

    def copy(start, ckpt, target):
        stream = src.topic_stream(spark, source, ["t1"], start=start, checkpoint=ckpt)
        run(jobs.start_topic_copy(src.distinct_records(stream), target, ckpt))
        return sorted((r.msg_partition, r.msg_offset) for r in spark.read.parquet(target)
                      .collect()) if glob.glob(os.path.join(target, "*.parquet")) else []

    ckpt, out = str(tmp_path / "c1"), str(tmp_path / "o1")
    assert copy({("t1", 0): 3}, ckpt, out) == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    assert copy("latest", str(tmp_path / "c2"), str(tmp_path / "o2")) == []
    # New records arrive, plus a copy of an old one; the restart keeps its saved
    # positions although it now asks for the earliest offsets.
    land(spark, folder, [("t1", 0, 5, b"k", b"new", T0 + dt.timedelta(seconds=5)),
                         RECORD_ROWS[1]], tp.RECORD_SCHEMA)
    got = copy("earliest", ckpt, out)
    assert got == [(0, 3), (0, 4), (0, 5)] + [(1, o) for o in range(5)]


def test_batch_audit_ranges(spark, tmp_path):
    folder = str(tmp_path / "topic")
    land(spark, folder, RECORD_ROWS[:3] + RECORD_ROWS[5:8], tp.RECORD_SCHEMA)
    land(spark, folder, RECORD_ROWS[3:5] + RECORD_ROWS[8:] + RECORD_ROWS[3:4],
         tp.RECORD_SCHEMA)
    stream = src.distinct_records(src.topic_stream(spark, tp.TopicSource(path=folder),
                                                   max_per_batch=10))
    audit = str(tmp_path / "audit")
    run(jobs.start_batch_audit(stream, audit, str(tmp_path / "ckpt")))
    got = sorted(tuple(r) for r in sinks.all_batches(spark, audit).select(
        "batch_id", "msg_partition", "records", "from_offset", "until_offset").collect())
    assert got == [(0, 0, 3, 0, 3), (0, 1, 3, 0, 3), (1, 0, 2, 3, 5), (1, 1, 2, 3, 5)]


def test_publish_a_stream_then_read_it_back(spark, tmp_path):
    folder = str(tmp_path / "topic")
    land(spark, folder, RECORD_ROWS, tp.RECORD_SCHEMA)
    out = tp.TopicSource(path=str(tmp_path / "out"))
    stream = tp.decoded(src.topic_stream(spark, tp.TopicSource(path=folder)))
    routed = tp.with_route(stream.withColumn("msg_key", stream["topic"]), "msg_key", 4)
    run(jobs.start_publish(routed, out, "copies", str(tmp_path / "ckpt")))
    got = tp.read_published(spark, out, "copies").collect()
    assert len(got) == len(RECORD_ROWS)
    assert {(r.msg_key, r.msg_partition) for r in got} == {("t1", java_hash_mod("t1", 4))}


def java_hash_mod(s, n):
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return (h - (1 << 32) if h >= (1 << 31) else h) % n


def test_text_file_lines_stream_into_running_counts(spark, tmp_path):
    feed = tmp_path / "text"
    feed.mkdir()
    (feed / "a.txt").write_text("a b a\nb c\n")
    target, ckpt = str(tmp_path / "counts"), str(tmp_path / "ckpt")
    stream = src.line_stream(spark, str(feed), fmt="text")
    run(jobs.start_running_word_count(stream, target, ckpt))
    assert {tuple(r) for r in sinks.latest_snapshot(spark, target).collect()} == {
        ("a", 2), ("b", 2), ("c", 1)}


def test_running_counts_do_not_depend_on_batch_boundaries(spark, tmp_path):
    # Made-up lines with empty, all-space and repeated ones.
    values = ["a b", "", "  ", "b  c ", "a", "c c", "a b", " x"]
    rows = [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    want = {tuple(r) for r in jobs.running_word_counts(
        spark.createDataFrame(rows, TEXT)).collect()}
    for cuts in ([8], [1, 8], [3, 4, 6, 8]):
        feed = str(tmp_path / f"feed{len(cuts)}")
        start = 0
        for end in cuts:
            land(spark, feed, rows[start:end], TEXT)
            start = end
        target, ckpt = str(tmp_path / f"out{len(cuts)}"), str(tmp_path / f"ck{len(cuts)}")
        run(jobs.start_running_word_count(src.line_stream(spark, feed, max_files_per_batch=1),
                                          target, ckpt))
        assert {tuple(r) for r in sinks.latest_snapshot(spark, target).collect()} == want
