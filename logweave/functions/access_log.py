"""Parsing of web-server access-log lines.

A line has fifteen space-separated fields::

    domain ip ident user [time] "request" "full_url" status bytes "referrer"
    "user_agent" "forwarded_for" "country" "region_code" "city"

Bare fields are non-empty and hold no space; quoted fields are non-empty and
hold no double quote. A line is valid only when it has exactly this shape.
The pattern uses negated character classes between fixed delimiters, so it
never backtracks across fields, even on long junk lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BARE = r"([^ ]+)"
_QUOTED = r'"([^"]+)"'

# The whole-line pattern; group numbers follow the field order above.
LINE_PATTERN = (
    "^" + " ".join([_BARE, _BARE, _BARE, _BARE, r"\[([^\]]+)\]", _QUOTED, _QUOTED,
                    _BARE, _BARE, _QUOTED, _QUOTED, _QUOTED, _QUOTED, _QUOTED, _QUOTED])
    + r"\z"
)

FIELDS = ["domain", "ip", "ident", "user", "time", "request", "full_url", "status",
          "bytes", "referrer", "user_agent", "forwarded_for", "country", "region_code",
          "city"]

# Layout of the log time inside the brackets, e.g. 02/Mar/2024:01:02:03 +0800.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def is_valid_line(value: Column | str) -> Column:
    """True when the line has the access-log shape (false for null)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.rlike(LINE_PATTERN), F.lit(False))


def _regex_fields(v: Column) -> list[Column]:
    return [F.regexp_extract(v, LINE_PATTERN, i + 1) for i in range(len(FIELDS))]


def with_fields(valid_lines: DataFrame, value: str = "value", out: str = "f") -> DataFrame:
    """Adds ``out``, the struct of the fifteen raw fields (brackets and quotes
    removed), to rows already known to be valid lines.

    On a valid line without a quote in its time, splitting on ``"`` gives 17
    parts with the quoted values at odd positions; the head holds the four
    bare fields and the bracketed time, and part 4 the status and bytes. The
    splits are separate projections, each computed once per row, instead of
    fifteen regex group extractions. Lines with a quote inside the time (valid,
    but rare) take the regex extraction.
    """
    v = F.col(value)
    staged = (valid_lines.withColumn("_q", F.split(v, '"', -1))
              .withColumn("_h", F.split(F.get("_q", 0), " ", -1))
              .withColumn("_t", F.split(F.get("_q", 4), " ", -1)))
    head = F.get("_q", 0)
    bare = [F.get("_h", i) for i in range(4)]
    prefix = F.length(bare[0]) + F.length(bare[1]) + F.length(bare[2]) + F.length(bare[3]) + 4
    # "[time] " -> "time": skip the prefix and "[", drop "] " at the end.
    time_inner = F.substring(head, prefix + 2, F.length(head) - prefix - 3)
    q = {i: F.get("_q", i) for i in (1, 3, 5, 7, 9, 11, 13, 15)}
    fast = [bare[0], bare[1], bare[2], bare[3], time_inner, q[1], q[3], F.get("_t", 1),
            F.get("_t", 2), q[5], q[7], q[9], q[11], q[13], q[15]]
    fast_struct = F.struct(*[c.alias(n) for c, n in zip(fast, FIELDS)])
    slow_struct = F.struct(*[c.alias(n) for c, n in zip(_regex_fields(v), FIELDS)])
    f = F.when(F.size("_q") == 17, fast_struct).otherwise(slow_struct)
    return staged.withColumn(out, f).drop("_q", "_h", "_t")


def parse_lines(df: DataFrame, value: str = "value", out: str = "f") -> DataFrame:
    """Adds ``out``: the field struct of valid lines, null for malformed ones."""
    ok = df.withColumn("_ok", is_valid_line(value))
    good = with_fields(ok.where(F.col("_ok")), value, out)
    bad = ok.where(~F.col("_ok")).withColumn(out, F.lit(None).cast(good.schema[out].dataType))
    return good.unionByName(bad).drop("_ok")


def log_time(time_text: Column | str) -> Column:
    """Instant of a log time such as ``02/Mar/2024:01:02:03 +0800``; null if unreadable."""
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.try_to_timestamp(t, F.lit(TIME_FORMAT))


def log_day(instant: Column) -> Column:
    """The date at +0800, the zone of the log, whatever the zone of the session."""
    return F.date_from_unix_date(F.floor((F.unix_seconds(instant) + 8 * 3600) / 86400).cast("int"))


def visitor_key(user_agent: Column | str, ip: Column | str) -> Column:
    """Visitor key: the quoted user agent directly followed by the address."""
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    addr = F.col(ip) if isinstance(ip, str) else ip
    return F.concat(F.lit('"'), ua, F.lit('"'), addr)
