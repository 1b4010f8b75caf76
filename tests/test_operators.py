"""Operators against brute-force versions: nested-loop range joins, ordered
sorts, and one-command-at-a-time replays of key-value logs."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from logweave.operators import ranking, sampling

# --- range join -------------------------------------------------------------------

RANGE = st.tuples(st.integers(0, 5000), st.integers(0, 5000), st.sampled_from("ABCDE"))


# --- ranking ----------------------------------------------------------------------------

def test_top_n_breaks_ties_by_last_key(spark):
    df = spark.createDataFrame([("h", "/a", 5), ("h", "/b", 2), ("h", "/c", 2), ("h", "/d", 2)],
                               "host string, url string, hits bigint")
    top = ranking.top_n_per_group(df, ["host"], [F.col("hits").desc(), F.col("url")], 3)
    assert [(r.url, r.rank) for r in top.orderBy("rank").collect()] == [
        ("/a", 1), ("/b", 2), ("/c", 3)]


def test_top_n_plans_a_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    top = ranking.top_n_per_group(df, ["g"], [F.col("v").desc()], 3)
    top.collect()
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 3)), max_size=60),
       st.integers(1, 8), st.integers(1, 6))
def test_first_distinct_equals_sorted_unique(spark, recs, n, parts):
    rows = [(k, k * 10) for k, copies in recs for _ in range(copies)]
    df = spark.createDataFrame(rows, "k int, t int").repartition(parts)
    got = [(r.pos, r.k) for r in ranking.first_distinct(df, ["k"], ["t", "k"], n).collect()]
    want = list(enumerate(sorted({k for k, _ in recs})[:n], start=1))
    assert sorted(got) == want


def test_first_distinct_sorts_no_payloads(spark):
    df = spark.createDataFrame([(2, 1, "b"), (1, 2, "a"), (1, 2, "a"), (None, 3, "c")], "k int, t int, payload string")
    first = ranking.first_distinct(df, ["k"], ["t", "k"], 3)
    assert {tuple(r) for r in first.select("pos", "k", "payload").collect()} == {(1, 2, "b"), (2, 1, "a"), (3, None, "c")}
    plan = first._jdf.queryExecution().optimizedPlan().toString().splitlines()
    ranked = [line for line in plan if "Window" in line or "Sort" in line]
    assert ranked and not any("payload" in line for line in ranked)


def test_keyed_sample_ignores_layout(spark):
    df = spark.range(5000).select(F.col("id").alias("k"))
    a = {r.k for r in sampling.keyed_sample(df, ["k"], 0.1, 7).collect()}
    b = {r.k for r in sampling.keyed_sample(df.repartition(13), ["k"], 0.1, 7).collect()}
    assert a == b and 350 < len(a) < 650


# --- key-value replays ----------------------------------------------------------------

_INT = re.compile(r"-?[0-9]+\Z")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def replay(cmds):
    """Applies commands one at a time: strings, GET replies, carts and boards."""
    strings, replies, carts, boards = {}, {}, {}, {}
    for seq, cmd, key, field, arg in sorted(cmds):
        op = cmd.upper()
        if key is None:
            continue
        if op == "SET":
            strings[key] = (arg, seq)
        elif op == "GET":
            replies[seq] = (key, strings.get(key, (None,))[0])
        elif op == "DEL":
            strings.pop(key, None)
            if key.startswith("cart:"):
                carts.pop(key, None)
            if key.startswith("board:"):
                boards.pop(key, None)
        elif key.startswith("cart:") and field is not None:
            cart = carts.setdefault(key, {})
            if op == "HSET":
                cart[field] = int(arg) if arg is not None and _INT.match(arg) else None
            elif op == "HDEL":
                cart.pop(field, None)
            elif op == "HINCRBY" and arg is not None and _INT.match(arg):
                if field not in cart:
                    cart[field] = 0
                if cart[field] is not None:
                    cart[field] += int(arg)
        elif key.startswith("board:") and field is not None and op == "ZINCRBY":
            if arg is not None and _DEC.match(arg) and math.isfinite(float(arg)):
                board = boards.setdefault(key, {})
                board[field] = board.get(field, 0.0) + float(arg)
    return strings, replies, carts, boards


COMMAND = st.tuples(
    st.sampled_from(["SET", "get", "GET", "DEL", "HSET", "hset", "HINCRBY", "HDEL",
                     "ZINCRBY", "PING"]),
    st.sampled_from(["k1", "k2", "cart:a", "cart:b", "board:x", "board:y", None]),
    st.sampled_from(["i1", "i2", "I1", "i1 ", None]),
    st.sampled_from(["1", "-2", "5", " 2", "x", "", "0.5", "1e400", "nan", None]),
)

KV_SCHEMA = "seq bigint, ts timestamp, cmd string, key string, field string, arg string"


def as_frame(spark, cmds, seconds_apart):
    base = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(s, base + dt.timedelta(seconds=s * seconds_apart), c, k, f, a)
            for s, c, k, f, a in cmds]
    return spark.createDataFrame(rows, KV_SCHEMA)


def test_sql_fan_out_and_preview(spark):
    from logweave.operators.relational import fan_out, preview, run_sql
    df = spark.createDataFrame([(1, 20), (2, 30), (3, 25)], "id int, age int")
    young = run_sql(spark, "SELECT id FROM {t} WHERE age < :a ORDER BY id", {"a": 26}, t=df)
    assert [r.id for r in young.collect()] == [1, 3]
    parts = fan_out(df, {"old": F.col("age") >= 26, "young": F.col("age") < 26})
    assert parts["old"].count() == 1 and parts["young"].count() == 2
    df.unpersist()
    assert [r.id for r in preview(df, 2, [F.col("age").desc()], show=False).collect()] == [2, 3]


def brute_paired(events):
    """Sorts each phone-station's events and pairs an entry with a following exit."""
    out = {}
    by_key = {}
    for phone, station, t, kind in events:
        by_key.setdefault((phone, station), []).append((t, 0 if kind == "1" else 1))
    for key, evs in by_key.items():
        evs.sort()
        dwell = pairs = 0
        for (t, k), nxt in zip(evs, evs[1:] + [None]):
            if k == 0 and nxt is not None and nxt[1] == 1:
                dwell += nxt[0] - t
                pairs += 1
        out[key] = (dwell, pairs, len(evs) - 2 * pairs)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["p1", "p2"]), st.sampled_from(["s1", "s2"]),
                          st.integers(0, 400000), st.sampled_from(["1", "0", "2"])),
                max_size=40),
       st.sampled_from([3600, 86400, 10 ** 9]))
def test_paired_dwell_equals_sequential_pairing(spark, events, block):
    from logweave.plans.mobility import paired_dwell
    df = spark.createDataFrame(events, "phone string, station string, time bigint, "
                                       "event_type string")
    got = {(r.phone, r.station): (r.dwell, r.pairs, r.unpaired)
           for r in paired_dwell(df, block).collect()}
    assert got == brute_paired(events)
