"""Sources and sinks: typed delimited lines with rejects, JSON and per-key text
round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from logweave.sources import files, json_files
from logweave.sources.text import (Field, accepted,
                                   parse_delimited, read_delimited, read_lines, rejected)

FIELDS = [Field("id", 0, "int"), Field("name", 1), Field("age", 2, "int")]


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_bad_rows_drop_null_and_fail(spark):
    df = lines(spark, "1,ann,20,extra", "2,bo", "x,cy,30", ",di,40", "3,ed,")
    dropped = read_delimited(df, ",", FIELDS, on_error="drop").collect()
    assert [tuple(r) for r in dropped] == [(1, "ann", 20)]
    nulled = read_delimited(df, ",", FIELDS, on_error="null").collect()
    assert [tuple(r) for r in nulled] == [(1, "ann", 20), (None, "cy", 30), (None, "di", 40),
                                          (3, "ed", None)]
    with pytest.raises(Exception, match="rejected line"):
        read_delimited(df, ",", FIELDS, on_error="fail").collect()


def test_reject_reasons_in_order(spark):
    df = lines(spark, "1,a", "x,b,2", "1,c,y", "1,d,2")
    parsed = parse_delimited(df, ",", FIELDS, keep=["line"])
    assert sorted(tuple(r) for r in rejected(parsed).collect()) == [
        ("1,a", "short"), ("1,c,y", "bad_age"), ("x,b,2", "bad_id")]
    assert [tuple(r) for r in accepted(parsed).drop("line").collect()] == [(1, "d", 2)]


def test_separator_is_literal(spark):
    df = lines(spark, "1|a.b|3")
    got = read_delimited(df, "|", FIELDS, on_error="drop").collect()
    assert [tuple(r) for r in got] == [(1, "a.b", 3)]


def test_json_round_trip_and_existing_folder(spark, tmp_path):
    path = str(tmp_path / "people")
    df = spark.createDataFrame([(1, "ann", None), (2, "", 30)], "id int, name string, age int")
    json_files.write_json(df, path)
    back = json_files.read_json(spark, path, "id int, name string, age int")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "ann", None), (2, "", 30)]
    with pytest.raises(Exception):
        json_files.write_json(df, path, mode="errorifexists")
    json_files.write_json(df, path, mode="append")
    assert json_files.read_json(spark, path, "id int").count() == 4


def test_text_by_key_keeps_order_and_replaces(spark, tmp_path):
    path = str(tmp_path / "by_host")
    rows = [("h:1", 2, "b"), ("h:1", 1, "a"), ("h:1", 3, "c"), ("x", 1, "z")]
    df = spark.createDataFrame(rows, "host string, rank int, value string").repartition(3)
    files.write_text_by_key(df, path, "host", ["rank"])
    back = files.read_text_by_key(spark, path, "host")
    assert sorted(tuple(r) for r in back.collect()) == [
        ("h:1", 1, "a"), ("h:1", 2, "b"), ("h:1", 3, "c"), ("x", 1, "z")]
    files.write_text_by_key(df.where("host = 'x'"), path, "host", ["rank"])
    assert [r.host for r in files.read_text_by_key(spark, path, "host").collect()] == ["x"]


def test_read_lines(spark, tmp_path):
    p = tmp_path / "a.txt"
    p.write_text("one two\n\n  \nlast")
    got = [r.value for r in read_lines(spark, str(p)).collect()]
    assert got == ["one two", "", "  ", "last"]
