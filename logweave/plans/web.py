"""URL visit reports: hits per URL, hosts, and the most visited URLs overall,
per host and per URL prefix.

Input lines are ``stamp<TAB>url[<TAB>...]``; lines without a URL field are
skipped and the URL is taken exactly as written. URLs are counted first and
the host is parsed once per distinct URL, never once per visit.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.web import url_host
from logweave.operators import ranking
from logweave.session import work_dir
from logweave.sources import files
from logweave.sources.tables import read_table
from logweave.sources.text import split_fields

# Course-site prefixes ranked by default, tested literally and case-sensitively.
DEFAULT_PREFIXES = (
    "http://java.lessonhub.test",
    "http://ui.lessonhub.test",
    "http://h5.lessonhub.test",
    "http://bigdata.lessonhub.test",
)


def hits_order() -> list:
    """Most visits first; ties by URL ascending."""
    return [F.col("hits").desc(), F.col("url").asc()]


# --- transforms -------------------------------------------------------------

def visit_urls(lines: DataFrame, line_col: str = "line", with_day: bool = False) -> DataFrame:
    """``url`` of every visit line that has a second tab-separated field, and
    with ``with_day`` the ``day`` of its ``yyyyMMddHHmmss`` stamp (null when
    the stamp is not such a time)."""
    parts = split_fields(line_col, "\t")
    cols = [F.get("_f", 1).alias("url")]
    if with_day:
        stamp = F.get("_f", 0)
        cols.append(F.when(stamp.rlike(r"^[0-9]{14}\z"),
                           F.to_date(F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss"))))
                    .alias("day"))
    return lines.select(parts.alias("_f")).where(F.size("_f") >= 2).select(*cols)


def count_urls(urls: DataFrame) -> DataFrame:
    """``(url, hits)``: visits per exact URL text (map-side combined)."""
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def with_host(df: DataFrame, col: str = "url") -> DataFrame:
    """Adds ``host`` parsed from a URL column."""
    return df.withColumn("host", url_host(col))


def hosts_with_hits(url_hits: DataFrame) -> DataFrame:
    """``(host, hits)`` for every non-null host, from per-URL counts.

    URLs without a host are dropped by a condition on an aggregate (the count
    of non-null hosts in the group). A plain ``host IS NOT NULL`` filter would
    be pushed below the URL count and parse the host of every visit instead
    of every distinct URL.
    """
    per_host = with_host(url_hits).groupBy("host").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count("host").alias("_named"))
    return per_host.where(F.col("_named") > 0).select("host", "hits")


def top_urls_per_host(url_hits: DataFrame, n: int = 3) -> DataFrame:
    """``(host, rank, url, hits)``: each host's ``n`` most visited URLs.

    URLs without a host form their own group, which is dropped after ranking
    (see :func:`ranking.top_n_per_named_group`), so hosts are parsed once per
    distinct URL.
    """
    return ranking.top_n_per_named_group(with_host(url_hits), "host", hits_order(), n).select(
        "host", "rank", "url", "hits")


def top_urls_per_prefix(url_hits: DataFrame, prefixes: Sequence[str],
                        n: int = 3) -> DataFrame:
    """``(prefix, rank, url, hits)``: for each prefix its ``n`` most visited URLs.

    A URL counts under every prefix it starts with; the prefix list is a small
    literal array, matched in one pass with no join.
    """
    plist = F.array(*[F.lit(p) for p in prefixes])
    tagged = url_hits.select(
        "url", "hits",
        F.explode(F.filter(plist, lambda p: F.startswith(F.col("url"), p))).alias("prefix"))
    return ranking.top_n_per_group(tagged, ["prefix"], hits_order(), n).select(
        "prefix", "rank", "url", "hits")


# --- jobs -------------------------------------------------------------------

def _url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_urls(visit_urls(read_table(spark, data_dir, "url_visits")))


def url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per exact URL (scheme, case, port and query string included)."""
    return _url_hits(spark, data_dir)


def url_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per exact URL and day of the visit stamp."""
    urls = visit_urls(read_table(spark, data_dir, "url_visits"), with_day=True)
    return urls.groupBy("day", "url").agg(F.count(F.lit(1)).alias("hits"))


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit labelled with the host of its URL."""
    return with_host(visit_urls(read_table(spark, data_dir, "url_visits"))).select(
        "url", "host")


def distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts seen in the visit log, with the visits to each."""
    return hosts_with_hits(_url_hits(spark, data_dir))


def top_urls_global(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most visited URLs overall: ``(rank, url, hits)``."""
    return ranking.top_k(_url_hits(spark, data_dir), hits_order(), k).select(
        "rank", "url", "hits")


def url_top3_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited URLs of every host."""
    return top_urls_per_host(_url_hits(spark, data_dir), 3)


def url_top3_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host with its three most visited URLs as a ranked list."""
    ranked = top_urls_per_host(_url_hits(spark, data_dir), 3)
    return ranking.collect_ranked(ranked, ["host"], ["url", "hits"])


def url_top3_per_prefix(spark: SparkSession, data_dir: str,
                        prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """For each course-site prefix, its three most visited URLs."""
    return top_urls_per_prefix(_url_hits(spark, data_dir), prefixes, 3)


def url_top3_written_by_host(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Writes each host's top three URLs to ``host=<host>/`` as ``url<TAB>hits``
    lines in rank order, replacing earlier output, and returns what it reads back.
    """
    target = out_dir or work_dir(spark, "url-top3-by-host")
    ranked = top_urls_per_host(_url_hits(spark, data_dir), 3)
    lines = ranked.select("host", "rank",
                          F.concat_ws("\t", "url", F.col("hits").cast("string")).alias("value"))
    files.write_text_by_key(lines, target, "host", ["rank"])
    back = files.read_text_by_key(spark, target, "host")
    parts = F.split(F.col("value"), "\t", -1)
    return back.select(
        "host", "rank",
        F.get(parts, 0).alias("url"),
        F.get(parts, 1).cast("bigint").alias("hits"))
