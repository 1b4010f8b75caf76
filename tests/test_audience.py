"""Sessions, returning visitors and busiest minutes against plain Python, on requests made up
for the tests whose times gather around midnight, full hours and the limits."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from logweave.plans import audience
from logweave.sources.files import replace_days
from logweave.sources.topics import RECORD_SCHEMA

ZONE = dt.timezone(dt.timedelta(hours=8))
MIDNIGHT = int(dt.datetime(2025, 6, 3, tzinfo=ZONE).timestamp())


def _record(offset: int, domain: str, ip: str, at: int | None):
    time = "no time" if at is None else dt.datetime.fromtimestamp(at, ZONE).strftime("%d/%b/%Y:%H:%M:%S %z")
    line = f'{domain} {ip} - - [{time}] "GET" "url" 200 5 "-" "agent" "-" "CN" "1" "Town"'
    return ("site-access", 0, offset, None, bytearray(line.encode()), dt.datetime(2025, 6, 3))


@pytest.fixture(scope="module")
def requests():
    draw = random.Random(6)
    near = [MIDNIGHT + k for k in (-86400, -3600, -1860, -1800, -60, -1, 0, 1, 59, 60, 1799, 1800, 1801, 3600, 86400, 90000)]
    return [(draw.choice("ab"), f"ip{draw.randint(0, 9)}", draw.choice(near) + draw.choice([0, 0, 1, 30]))
            for _ in range(260)]


@pytest.fixture(scope="module")
def records(spark, requests):
    rows = [_record(k, *r) for k, r in enumerate(requests)] + [_record(999, "a", "ip0", None)]
    return spark.createDataFrame(rows + rows[:50], RECORD_SCHEMA).repartition(4)


def _day(at: int) -> dt.date:
    return dt.datetime.fromtimestamp(at, ZONE).date()


def test_daily_audience(records, requests):
    times = defaultdict(list)
    for domain, ip, at in requests:
        times[domain, ip].append(at)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (domain, _), visits in times.items():
        visits.sort()
        sessions = [[visits[0]]]
        for at in visits[1:]:
            if at - sessions[-1][-1] > 1800:
                sessions.append([])
            sessions[-1].append(at)
        for at in visits:
            want[domain, _day(at)][0] += 1
        for day in {_day(at) for at in visits}:
            want[domain, day][1] += 1
        want[domain, _day(visits[0])][2] += 1
        for session in sessions:
            want[domain, _day(session[0])][3] += 1
            want[domain, _day(session[0])][4] += len(session) == 1
    got = {tuple(r)[:2]: list(r)[2:] for r in audience.daily_audience(records).collect()}
    assert got == want


def test_peak_minutes(records, requests):
    times = defaultdict(list)
    for _, ip, at in requests:
        times[ip].append(at)
    want = {}
    for ip, visits in times.items():
        most, start = max((sum(at <= t < at + 60 for t in visits), -at) for at in visits)
        want[ip] = (len(visits), most, -start)
    got = {r["ip"]: (r["hits"], r["peak_hits"], int(r["peak_start"].timestamp()))
           for r in audience.peak_minutes(records).collect()}
    assert got == want


def test_retention(records, requests):
    days = defaultdict(set)
    for domain, ip, at in requests:
        days[domain, ip].add(_day(at))
    want = defaultdict(int)
    for (domain, _), seen in days.items():
        for day in seen:
            want[domain, min(seen), (day - min(seen)).days] += 1
    assert {tuple(r)[:3]: r["visitors"] for r in audience.retention(records).collect()} == want


def test_a_rerun_replaces_only_its_days(spark, tmp_path):
    path = str(tmp_path)
    replace_days(spark.createDataFrame([("2025-06-01", 1), ("2025-06-02", 1)], "day string, n int"), path)
    for _ in range(2):
        replace_days(spark.createDataFrame([("2025-06-02", 2), ("2025-06-03", 2)], "day string, n int"), path)
    assert sorted((str(r["day"]), r["n"]) for r in spark.read.parquet(path).collect()) == [
        ("2025-06-01", 1), ("2025-06-02", 2), ("2025-06-03", 2)]
