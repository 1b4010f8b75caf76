"""Access-log reports over the access-log topics.

Records arrive as topic rows; redelivered copies share ``(topic,
msg_partition, msg_offset)`` and are dropped. Lines are parsed before
de-duplication (a narrow, per-row step), so the de-duplicating shuffle carries
only the key and the few fields a report needs. Aggregates then combine
map-side, so hot domains or a crawler address do not concentrate work.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import access_log as al
from logweave.functions.numbers import digits_int, digits_long
from logweave.functions.web import ip_number, url_host
from logweave.operators import ranking, sampling
from logweave.operators.range_join import range_lookup
from logweave.plans.geo import lookup_ranges
from logweave.session import work_dir
from logweave.sources import topics as tp
from logweave.sources.tables import read_table


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access-log topic records of a data folder."""
    return read_table(spark, data_dir, "log_records")


def valid(records: DataFrame) -> DataFrame:
    """Decoded valid records with ``f``, the struct of their raw fields."""
    lines = tp.decoded(records)
    return al.with_fields(lines.where(al.is_valid_line("value")))


def request_fields(records: DataFrame, distinct: bool = True, **cols) -> DataFrame:
    """One row per distinct valid record: the record key plus ``cols``, a
    mapping of output name to a column over the parsed struct ``f``.

    Copies of a record are identical, so a ``distinct`` over the key and the
    derived columns removes them; it is a hash aggregate combined map-side,
    over only the columns the report needs. ``distinct=False`` skips it for
    records already free of copies.
    """
    out = valid(records).select(*tp.RECORD_KEY, *[c.alias(n) for n, c in cols.items()])
    return out.distinct() if distinct else out


def _seven() -> dict:
    f = F.col("f")
    ua = F.concat(F.lit('"'), f["user_agent"], F.lit('"'))
    return dict(
        domain=f["domain"],
        ip=f["ip"],
        time=F.concat(F.lit("["), f["time"], F.lit("]")),
        url=F.concat(F.lit('"'), f["request"], F.lit('"')),
        ref=F.concat(F.lit('"'), f["referrer"], F.lit('"')),
        ua=ua,
        suuid=F.concat(ua, f["ip"]),
    )


def seven_columns(records: DataFrame, distinct: bool = True) -> DataFrame:
    """The request table with delimiters kept: domain, ip, time in brackets,
    url (the quoted request line), ref and ua in quotes, and suuid (the quoted
    user agent directly followed by the address)."""
    return request_fields(records, distinct, **_seven())


def sorted_out(records: DataFrame) -> DataFrame:
    """Every record with ``valid``, the columns of :func:`seven_columns` (null unless valid) and
    ``malformed``, the text of a malformed line, in place of its payload: both tables in one pass."""
    lines = al.with_fields(tp.decoded(records).withColumn("valid", al.is_valid_line("value")))
    columns = {name: F.when(F.col("valid"), col) for name, col in _seven().items()}
    return (lines.withColumns(columns | {"malformed": F.when(~F.col("valid"), F.col("value"))})
            .drop("f", "value", "msg_key", "msg_time"))


def typed_fields(records: DataFrame) -> DataFrame:
    """The thirteen typed fields, brackets and quotes removed."""
    f = F.col("f")
    return request_fields(
        records,
        domain=f["domain"], ip=f["ip"], ts=al.log_time(f["time"]),
        request=f["request"], full_url=f["full_url"],
        status=digits_int(f["status"]), bytes=digits_long(f["bytes"]),
        referrer=f["referrer"], user_agent=f["user_agent"],
        forwarded_for=f["forwarded_for"], country=f["country"],
        region_code=f["region_code"], city=f["city"])


def malformed(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct records that are not valid lines: key and text."""
    lines = tp.decoded(records).where(~al.is_valid_line("value"))
    out = lines.select(*tp.RECORD_KEY, "value")
    return out.distinct() if distinct else out


# --- jobs -------------------------------------------------------------------

def access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log records turned into the seven-column request table."""
    return seven_columns(log_records(spark, data_dir))


def access_log_quarantine(spark: SparkSession, data_dir: str,
                          target: str | None = None) -> DataFrame:
    """Writes the malformed records to a quarantine table and returns it.

    With the valid records of :func:`access_log_records` they partition the
    distinct records.
    """
    path = target or work_dir(spark, "access-quarantine")
    malformed(log_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def access_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log records parsed into thirteen typed fields."""
    return typed_fields(log_records(spark, data_dir))


def access_status_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes served per domain and response status."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          status=digits_int(f["status"]), bytes=digits_long(f["bytes"]))
    return status_report(reqs)


def status_report(reqs: DataFrame) -> DataFrame:
    """``(domain, status, hits, bytes_total)`` from request rows."""
    return reqs.groupBy("domain", "status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_total"))


def access_hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per domain and UTC hour of the time written in the line."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          ts=al.log_time(f["time"]))
    return hourly_report(reqs)


def hourly_report(reqs: DataFrame) -> DataFrame:
    """``(domain, hour, hits)`` from request rows with ``ts``."""
    # Truncate on epoch seconds so the hour is UTC whatever the session zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return reqs.groupBy("domain", hour.alias("hour")).agg(F.count(F.lit(1)).alias("hits"))


def access_top3_requests_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent request lines of every domain."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          request=f["request"])
    return top_report(reqs, "request", 3)


def top_report(reqs: DataFrame, col: str, n: int) -> DataFrame:
    """``(domain, rank, <col>, hits)``: each domain's ``n`` most frequent values."""
    counts = reqs.groupBy("domain", col).agg(F.count(F.lit(1)).alias("hits"))
    return ranking.top_n_per_group(
        counts, ["domain"], [F.col("hits").desc(), F.col(col).asc()], n
    ).select("domain", "rank", col, "hits")


def access_top_visitors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most active visitors (user agent plus address) of every domain."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          suuid=al.visitor_key(f["user_agent"], f["ip"]))
    return top_report(reqs, "suuid", n)


def access_referrer_hosts(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` hosts that refer most valid requests to each domain.

    The referrer's host is parsed once per distinct (domain, referrer) after
    counting; requests without a referring URL (``-``) are left out.
    """
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          referrer=f["referrer"])
    per_ref = reqs.groupBy("domain", "referrer").agg(F.count(F.lit(1)).alias("hits"))
    # Dropping referrers without a host by an aggregate condition keeps the
    # host parse after the counts (a key filter would be pushed to every line).
    hosts = (per_ref.withColumn("referrer_host", url_host("referrer"))
             .groupBy("domain", "referrer_host")
             .agg(F.sum("hits").cast("bigint").alias("hits"),
                  F.count("referrer_host").alias("_named"))
             .where(F.col("_named") > 0).drop("_named"))
    return ranking.top_n_per_group(
        hosts, ["domain"], [F.col("hits").desc(), F.col("referrer_host").asc()], n
    ).select("domain", "rank", "referrer_host", "hits")


def approx_distinct_visitors(spark: SparkSession, data_dir: str,
                             rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per domain (HyperLogLog++, ``rsd`` relative
    standard deviation). Copies and repeat visits cannot add visitors, so no
    de-duplication shuffle is needed."""
    p = valid(log_records(spark, data_dir))
    keyed = p.select(F.col("f")["domain"].alias("domain"),
                     al.visitor_key(F.col("f")["user_agent"], F.col("f")["ip"]).alias("suuid"))
    return keyed.groupBy("domain").agg(
        F.approx_count_distinct("suuid", rsd).cast("bigint").alias("visitors"))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of response bytes per domain.

    ``percentile_approx`` keeps a mergeable summary per task; with
    ``accuracy`` 10000 the rank error is at most n/10000. Records without
    integer bytes are skipped inside the aggregate (it ignores nulls) rather
    than by a filter, which Spark would push below the line parsing and so
    parse every line twice.
    """
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), domain=f["domain"],
                          bytes=digits_long(f["bytes"]))
    return quantile_report(reqs, accuracy)


def quantile_report(reqs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``(domain, n, p50, p95)`` of integer ``bytes`` from request rows."""
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    per_domain = reqs.groupBy("domain").agg(F.count("bytes").alias("n"), q.alias("_q"))
    return per_domain.where(F.col("n") > 0).select(
        "domain", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"))


def sample_access_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """About ``fraction`` of the distinct valid records, each kept independently.

    The draw hashes the record key with the seed, so copies of a record are
    kept or dropped together and only the sample is de-duplicated.
    """
    recs = tp.decoded(log_records(spark, data_dir)).select(*tp.RECORD_KEY, "value")
    kept = sampling.keyed_sample(recs, tp.RECORD_KEY, fraction, seed)
    return kept.where(al.is_valid_line("value")).distinct()


def hits_by_province(requests: DataFrame, ranges: DataFrame,
                     by: Sequence[str] = ()) -> DataFrame:
    """Requests per province of the client address (and per ``by`` columns).

    Requests are first counted per (address number, ``by``), which collapses
    hot addresses map-side; only those counts meet the range table. Every
    containing range counts a request once; requests without a number or a
    range count under a null province.
    """
    per_ip = requests.groupBy("ip_num", *by).agg(F.count(F.lit(1)).alias("_n"))
    located = range_lookup(per_ip, ranges, "ip_num", "start_ip", "end_ip", ["province"],
                           how="left")
    return located.groupBy("province", *by).agg(F.sum("_n").cast("bigint").alias("hits"))


def access_hits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests counted by the province of the client address."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), ip_num=ip_number(f["ip"]))
    return hits_by_province(reqs, lookup_ranges(spark, data_dir))


def access_hits_by_province_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests counted by client province and requested domain."""
    f = F.col("f")
    reqs = request_fields(log_records(spark, data_dir), ip_num=ip_number(f["ip"]),
                          domain=f["domain"])
    return hits_by_province(reqs, lookup_ranges(spark, data_dir), by=["domain"]).select(
        "province", "domain", "hits")


def reports_from_fields(fields: DataFrame, ranges: DataFrame) -> dict[str, DataFrame]:
    """Every per-domain report from a table of distinct typed requests (the
    output of :func:`typed_fields`, stored once), so many reports need one
    parse and one de-duplication of the raw log instead of one each.

    Approximate distinct visitors come from the same rows; ``ranges`` is the
    allocation table for the province reports.
    """
    visitor = al.visitor_key("user_agent", "ip").alias("suuid")
    reqs = fields.select("domain", "ip", "ts", "request", "status", "bytes", visitor,
                         ip_number("ip").alias("ip_num"))
    return {
        "access_status_by_domain": status_report(reqs),
        "access_hourly_hits": hourly_report(reqs),
        "access_top3_requests_per_domain": top_report(reqs, "request", 3),
        "access_top_visitors": top_report(reqs, "suuid", 10),
        "approx_distinct_visitors": reqs.groupBy("domain").agg(
            F.approx_count_distinct("suuid", 0.01).cast("bigint").alias("visitors")),
        "approx_bytes_quantiles": quantile_report(reqs),
        "access_hits_by_province": hits_by_province(reqs, ranges),
        "access_hits_by_province_domain": hits_by_province(reqs, ranges, by=["domain"]).select(
            "province", "domain", "hits"),
    }


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct records by broker time, with a 1-based position."""
    recs = tp.decoded(log_records(spark, data_dir)).select(*tp.RECORD_KEY, "value", "msg_time")
    first = ranking.first_distinct(recs, tp.RECORD_KEY, ["msg_time", *tp.RECORD_KEY], n)
    return first.select("pos", *tp.RECORD_KEY, "value").orderBy("pos")
