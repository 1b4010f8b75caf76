"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions import access_log as al
from logweave.functions.numbers import finite_double, strict_int, strict_long
from logweave.functions.routing import route
from logweave.functions.text import token_positions, tokens
from logweave.functions.web import ip_number, url_host


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_tokens_follow_jvm_split(spark):
    df = one_col(spark, [" a  b  ", "", "  ", "a\tb c", None])
    got = [r[0] for r in df.select(tokens("x")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb", "c"], None]


def test_tokens_without_empties_keep_positions(spark):
    df = one_col(spark, [" a  b  "])
    got = df.select(F.inline(token_positions("x", keep_empty=False))).collect()
    assert [(r.pos, r.word) for r in got] == [(1, "a"), (3, "b")]


def test_url_host(spark):
    urls = ["http://A.example.com:80/x", "http://a_b.example.com/", "junk",
            "https://user@h.example:8080/p q?x=1", "http://ü.example/x", "", "http:///x",
            "http://h.example?q", "http://h.example#f", None]
    got = [r[0] for r in one_col(spark, urls).select(url_host("x")).collect()]
    assert got == ["A.example.com", "a_b.example.com", None, "h.example", "ü.example", None,
                   None, "h.example", "h.example", None]


def test_ip_number(spark):
    ips = ["192.0.2.1", "255.255.255.255", "1.2.3", "1.2.3.256", "001.002.003.004",
           " 1.2.3.4", "::1", "unknown", "1.2.3.4.5", "1234.1.1.1", None]
    got = [r[0] for r in one_col(spark, ips).select(ip_number("x")).collect()]
    assert got == [3221225985, 4294967295, None, None, 16909060, None, None, None, None,
                   None, None]


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_route_examples(spark):
    got = [r[0] for r in one_col(spark, ["a", "ab", None, ""]).select(route("x", 4)).collect()]
    assert got == [1, 1, None, 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20), st.integers(1, 16))
def test_route_matches_jvm_string_hash(spark, keys, n):
    df = one_col(spark, keys)
    got = [r[0] for r in df.select(route("x", n)).collect()]
    assert got == [java_hash(k) % n for k in keys]


# A made-up access-log line in the expected layout, and broken variants of it.
SAMPLE = ('m.example.com 192.0.2.7 - - [02/Mar/2024:01:02:03 +0800] "GET /a?id=1 HTTP/1.1" '
          '"http://m.example.com/a?id=1" 200 512 "-" "Agent/1.0 (X; Y)" "-" "Freedonia" "7" '
          '"Capital"')


def test_access_line_validity(spark):
    lines = [
        SAMPLE,
        SAMPLE[:60],
        SAMPLE.replace('"-" "Agent', '"" "Agent'),
        SAMPLE.replace(" - - ", " - bob "),
        SAMPLE.replace("Agent/1.0", 'Agent "1.0"'),
        SAMPLE + ' "extra"',
        '{"type":"heartbeat"}',
        "",
        SAMPLE.replace("HTTP/1.1", "HTTP/2.0"),
        SAMPLE + "\n",
    ]
    got = [r[0] for r in one_col(spark, lines).select(al.is_valid_line("x")).collect()]
    assert got == [True, False, False, True, False, False, False, False, True, False]


def test_access_fields_fast_and_slow_paths_agree(spark):
    quoted_time = SAMPLE.replace("01:02:03 +0800", '01:02:03 "+0800"')
    df = one_col(spark, [SAMPLE, quoted_time]).withColumnRenamed("x", "value")
    rows = al.with_fields(df).select("f.*").collect()
    assert rows[0].asDict() == {
        "domain": "m.example.com", "ip": "192.0.2.7", "ident": "-", "user": "-",
        "time": "02/Mar/2024:01:02:03 +0800", "request": "GET /a?id=1 HTTP/1.1",
        "full_url": "http://m.example.com/a?id=1", "status": "200", "bytes": "512",
        "referrer": "-", "user_agent": "Agent/1.0 (X; Y)", "forwarded_for": "-",
        "country": "Freedonia", "region_code": "7", "city": "Capital"}
    assert rows[1].time == '02/Mar/2024:01:02:03 "+0800"'
    assert rows[1].city == "Capital"


def test_log_time_is_an_instant(spark):
    df = one_col(spark, ["02/Mar/2024:01:02:03 +0800", "bad"])
    got = [r[0] for r in df.select(F.unix_seconds(al.log_time("x"))).collect()]
    assert got == [1709312523, None]


def test_strict_numbers(spark):
    vals = ["12", "-5", " 2", "2147483648", "+1", "1.0", "", None, "007"]
    rows = one_col(spark, vals).select(strict_int("x"), strict_long("x")).collect()
    assert [r[0] for r in rows] == [12, -5, None, None, None, None, None, None, 7]
    assert [r[1] for r in rows] == [12, -5, None, 2147483648, None, None, None, None, 7]


def test_finite_double(spark):
    vals = ["0.5", "-1e3", ".5", "2.", "nan", "abc", "", "1e400", "inf", " 2", "1.5"]
    got = [r[0] for r in one_col(spark, vals).select(finite_double("x")).collect()]
    assert got == [0.5, -1000.0, 0.5, 2.0, None, None, None, None, None, None, 1.5]


def jvm_split_on_space(line: str) -> list[str]:
    """The JVM's String.split(" "): trailing empty tokens dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_host(url: str):
    if "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    for stop in "/?#":
        rest = rest.split(stop, 1)[0]
    rest = rest.rsplit("@", 1)[-1]
    rest = rest.split(":", 1)[0]
    return rest or None


def python_ip(ip: str):
    parts = ip.split(".")
    if len(parts) != 4 or not all(1 <= len(p) <= 3 and p.isascii() and p.isdigit()
                                  for p in parts):
        return None
    a, b, c, d = (int(p) for p in parts)
    if max(a, b, c, d) > 255:
        return None
    return (a << 24) | (b << 16) | (c << 8) | d


TEXTISH = st.text(alphabet=st.sampled_from(list(" a\tB,é中😀.:/@?#0123456789")), max_size=25)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTISH, min_size=1, max_size=25))
def test_tokens_equal_jvm_split(spark, lines):
    got = [r[0] for r in one_col(spark, lines).select(tokens("x")).collect()]
    assert got == [jvm_split_on_space(x) for x in lines]


URLISH = st.builds(lambda a, b, c: a + b + c,
                   st.sampled_from(["", "http://", "https://", "ftp://", "x://", "://"]),
                   TEXTISH, st.sampled_from(["", "/p", "?q=1", "#f", ":8080/x", "@h/x"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(URLISH, min_size=1, max_size=25))
def test_url_host_equals_plain_rules(spark, urls):
    got = [r[0] for r in one_col(spark, urls).select(url_host("x")).collect()]
    assert got == [python_host(u) for u in urls]


IPISH = st.one_of(
    st.builds(lambda *o: ".".join(o), *[st.sampled_from(["0", "7", "255", "256", "001", "1000",
                                                          "", "a", " 1"])] * 4),
    st.text(alphabet=st.sampled_from(list("0123456789. :abcdef")), max_size=16))


@settings(max_examples=25, deadline=None)
@given(st.lists(IPISH, min_size=1, max_size=25))
def test_ip_number_equals_plain_rules(spark, ips):
    got = [r[0] for r in one_col(spark, ips).select(ip_number("x")).collect()]
    assert got == [python_ip(i) for i in ips]
