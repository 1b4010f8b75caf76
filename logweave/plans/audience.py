"""Who visits the sites: daily audience, returning visitors, and the busiest minute of each client.

A visitor is a user agent with a client address. Requests are first counted per second, so
that a crawler's are a few rows in each task. Whatever follows a visitor or client through
time works on a day or an hour of it at once, and joins these by one row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import access_log as al
from logweave.plans.access_log import log_records, request_fields, valid
from logweave.session import work_dir
from logweave.sources.files import replace_days

#: A visitor who makes no request for longer than this begins a new session (seconds).
SESSION_GAP = 30 * 60
#: Seconds that a client's window covers.
WINDOW = 60
_HOUR = 3600


def _requests_per_second(records: DataFrame, **keys: Column) -> DataFrame:
    """``(*keys, at, n)``: distinct valid requests per second of the log's time.

    Requests without a readable time are dropped by a count, as Spark would push a condition
    on the time itself below the parsing, and so parse every line twice.
    """
    requests = request_fields(records, at=F.unix_seconds(al.log_time(F.col("f")["time"])), **keys)
    return (requests.groupBy(*keys, "at").agg(F.count("*").alias("n"), F.count("at").alias("timed"))
            .where(F.col("timed") > 0).drop("timed"))


def _day(at: str) -> Column:
    return al.log_day(F.timestamp_seconds(at))


def daily_audience(records: DataFrame) -> DataFrame:
    """``(domain, day, requests, visitors, new_visitors, sessions, bounces)``.

    Days are those of +0800. A session belongs to the day it starts; a bounce is one with a
    single request.
    """
    f, who = F.col("f"), ["domain", "visitor"]
    seconds = _requests_per_second(records, domain=f["domain"], visitor=al.visitor_key(f["user_agent"], f["ip"]))
    inside = Window.partitionBy(*who, "day").orderBy("at")
    seconds = seconds.withColumn("day", _day("at")).withColumns({
        "since": F.col("at") - F.lag("at").over(inside), "until": F.lead("at").over(inside) - F.col("at")})
    # Nulls mark the first and the last second of the day; the neighbouring days decide on those.
    starts, ends, single = F.col("since") > SESSION_GAP, F.col("until") > SESSION_GAP, F.col("n") == 1
    first, last = F.col("since").isNull(), F.col("until").isNull()
    days = seconds.groupBy(*who, "day").agg(
        F.sum("n").alias("requests"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.count_if(starts).alias("starts"), F.count_if(starts & ends & single).alias("bounces"),
        F.count_if(first & ends & single).alias("first_alone"), F.count_if(last & starts & single).alias("last_alone"),
        F.count_if(first & last & single).alias("only"))
    along = Window.partitionBy(*who).orderBy("day")
    days = days.withColumns({"before": F.lag("last").over(along), "after": F.lead("first").over(along)})
    new = (F.col("before").isNull() | (F.col("first") - F.col("before") > SESSION_GAP)).cast("int")
    over = (F.col("after").isNull() | (F.col("after") - F.col("last") > SESSION_GAP)).cast("int")
    return days.groupBy("domain", "day").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("visitors"),
        F.count_if(F.col("before").isNull()).alias("new_visitors"), F.sum(F.col("starts") + new).alias("sessions"),
        F.sum(F.col("bounces") + F.col("first_alone") * new + F.col("last_alone") * over
              + F.col("only") * new * over).alias("bounces"))


def retention(records: DataFrame) -> DataFrame:
    """``(domain, first_day, days_later, visitors)``: how many of the visitors that a domain
    first saw on a day came back so many days later.

    Every visitor is a set of days, which tasks can build in parts. Copies of a record don't
    change it, so the log is shuffled once.
    """
    f = F.col("f")
    days = valid(records).select(f["domain"].alias("domain"), al.visitor_key(f["user_agent"], f["ip"]).alias("visitor"),
                                 al.log_day(al.log_time(f["time"])).alias("day"))
    visitors = days.groupBy("domain", "visitor").agg(F.collect_set("day").alias("days"))
    first = F.array_min("days")
    return (visitors.select("domain", first.alias("first_day"), F.explode("days").alias("day"))
            .groupBy("domain", "first_day", F.date_diff("day", "first_day").alias("days_later"))
            .agg(F.count("*").alias("visitors")))


def peak_minutes(records: DataFrame) -> DataFrame:
    """``(ip, hits, peak_hits, peak_start)``: every client's requests, and the 60 seconds from
    one of them that hold most, the earliest if several do.

    Each hour of a client is worked on alone. The first minute of an hour also goes to the
    hour before, where windows may reach into it but don't start in it.
    """
    seconds = _requests_per_second(records, ip=F.col("f")["ip"]).withColumn("hour", F.floor(F.col("at") / _HOUR))
    reaches_back = F.col("at") % _HOUR < WINDOW - 1
    hours = F.when(reaches_back, F.array("hour", F.col("hour") - 1)).otherwise(F.array("hour"))
    window = Window.partitionBy("ip", "part").orderBy("at").rangeBetween(0, WINDOW - 1)
    found = (seconds.withColumn("part", F.explode(hours)).withColumn("within", F.sum("n").over(window))
             .where(F.col("part") == F.col("hour")))
    best = F.max(F.struct("within", (-F.col("at")).alias("order"))).alias("best")
    return found.groupBy("ip").agg(F.sum("n").alias("hits"), best).select(
        "ip", "hits", F.col("best")["within"].alias("peak_hits"),
        F.timestamp_seconds(-F.col("best")["order"]).alias("peak_start"))


# --- jobs -------------------------------------------------------------------

def site_daily_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores the audience of every domain and day in a table kept by day, and returns it.

    A rerun replaces the days it covers.
    """
    path = target or work_dir(spark, "daily-audience")
    replace_days(daily_audience(log_records(spark, data_dir)), path)
    return spark.read.parquet(path).select(
        "domain", F.col("day").cast("date").alias("day"), "requests", "visitors", "new_visitors", "sessions", "bounces")


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of each domain that come back, by first day and days since."""
    return retention(log_records(spark, data_dir))


def client_peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest minute of every client address, to find crawlers and set limits."""
    return peak_minutes(log_records(spark, data_dir))
