"""Phone dwell time at base stations.

Station pings are ``phone,time,station,event_type`` lines; event type ``1``
is an entry and any other value an exit. The dwell totals sum events without
pairing them: dwell is the sum of exit times minus the sum of entry times per
phone and station, so an unmatched entry leaves a large negative total
(flagged by ``balanced``). :func:`paired_dwell` instead pairs each entry with
the exit right after it. Totals are computed before the join to station
coordinates, so the join sees one row per (phone, station), not one per ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators import ranking
from logweave.operators.joins import join_dimension
from logweave.sources.tables import read_table
from logweave.sources.text import Field, accepted, parse_delimited, read_delimited, rejected

PING_FIELDS = [Field("phone", 0), Field("time", 1, "long"), Field("station", 2),
               Field("event_type", 3)]
STATION_FIELDS = [Field("station", 0), Field("x", 1), Field("y", 2)]


def parse_pings(lines: DataFrame) -> DataFrame:
    """Ping lines parsed, with ``reject_reason`` (``short``, ``bad_time``)."""
    return parse_delimited(lines, ",", PING_FIELDS, keep=["line"])


def pings(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed pings; ``on_error="fail"`` fails the job on the first bad line."""
    return read_delimited(read_table(spark, data_dir, "station_pings"), ",", PING_FIELDS,
                          on_error=on_error)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(station, x, y)`` of station lines with three fields; empty text as null."""
    parsed = accepted(parse_delimited(read_table(spark, data_dir, "base_stations"), ",",
                                      STATION_FIELDS))
    return parsed.select("station", *[F.when(F.col(c) != "", F.col(c)).alias(c)
                                      for c in ("x", "y")])


def dwell_totals(typed_pings: DataFrame) -> DataFrame:
    """``(phone, station, dwell, entries, exits, balanced)`` per phone and station."""
    entry = F.col("event_type") == F.lit("1")
    signed = F.when(entry, F.try_subtract(F.lit(0).cast("bigint"), F.col("time"))).otherwise(
        F.col("time"))
    return (typed_pings.groupBy("phone", "station")
            .agg(F.try_sum(signed).alias("dwell"),
                 F.count(F.when(entry, 1)).alias("entries"),
                 F.count(F.when(~entry, 1)).alias("exits"))
            .withColumn("balanced", F.col("entries") == F.col("exits")))


def paired_dwell(typed_pings: DataFrame, block_seconds: int = 86400) -> DataFrame:
    """``(phone, station, dwell, pairs, unpaired)`` pairing each entry with the
    event right after it at the same phone and station when that is an exit.

    Events are ordered by time, entries before exits at the same second.
    ``dwell`` sums exit minus entry time over the pairs; ``unpaired`` counts
    the events in no pair. The "next event" window runs per (phone, station,
    day); the last event of a day takes the first event of the next day that
    has one from a window over one summary row per (phone, station, day), so a
    hot phone or station is split by day.
    """
    entry = F.col("event_type") == F.lit("1")
    ev = (typed_pings.select("phone", "station", "time", entry.alias("is_entry"))
          .withColumn("_blk", F.floor(F.col("time") / block_seconds))
          .withColumn("_ev", F.struct("time", (~F.col("is_entry")).alias("exit_first"),
                                      "is_entry")))
    keys = ["phone", "station"]
    inside = Window.partitionBy(*keys, "_blk").orderBy("time", F.col("is_entry").desc())
    ev = ev.withColumn("_next", F.lead("_ev").over(inside))
    first = ev.groupBy(*keys, "_blk").agg(F.min("_ev").alias("_first"))
    later = first.withColumn("_after", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_blk"))).select(*keys, "_blk", "_after")
    ev = (ev.join(later, [*keys, "_blk"], "left")
          .withColumn("_next", F.coalesce("_next", "_after")))
    paired = F.col("is_entry") & F.col("_next").isNotNull() & ~F.col("_next")["is_entry"]
    return (ev.groupBy(*keys)
            .agg(F.sum(F.when(paired, F.col("_next")["time"] - F.col("time")))
                 .cast("bigint").alias("dwell"),
                 F.count(F.when(paired, 1)).alias("pairs"),
                 F.count(F.lit(1)).alias("_events"))
            .select(*keys, F.coalesce("dwell", F.lit(0)).cast("bigint").alias("dwell"), "pairs",
                    (F.col("_events") - 2 * F.col("pairs")).alias("unpaired")))


def hourly_visits(typed_pings: DataFrame) -> DataFrame:
    """``(station, hour_start, phones)``: distinct phones that entered a station in each hour."""
    entries = typed_pings.where(F.col("event_type") == "1")
    hour = F.try_subtract("time", F.pmod("time", F.lit(3600)))
    return entries.groupBy("station", hour.alias("hour_start")).agg(F.countDistinct("phone").alias("phones"))


def moves(typed_pings: DataFrame, block_seconds: int = 86400) -> DataFrame:
    """``(from_station, to_station, moves, phones)``: entries directly followed by an entry of
    the same phone at another station.

    Each day of a phone is put in order alone; from day to day, its last entry is followed
    by the first of the next day with one.
    """
    entries = (typed_pings.where(F.col("event_type") == "1").select("phone", "time", "station").distinct()
               .withColumn("day", F.floor(F.col("time") / block_seconds)))
    inside = Window.partitionBy("phone", "day").orderBy("time", "station")
    steps = entries.select("phone", F.col("station").alias("from_station"),
                           F.lead("station").over(inside).alias("to_station"))
    place = F.struct("time", "station")
    ends = entries.groupBy("phone", "day").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    over_night = ends.select("phone", F.col("last")["station"].alias("from_station"), F.lead(
        F.col("first")["station"]).over(Window.partitionBy("phone").orderBy("day")).alias("to_station"))
    return (steps.union(over_night).where("from_station != to_station")
            .groupBy("from_station", "to_station", "phone").agg(F.count("*").alias("n"))
            .groupBy("from_station", "to_station").agg(F.sum("n").alias("moves"), F.count("*").alias("phones")))


def located_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell totals joined to every coordinate line of their station (inner)."""
    totals = dwell_totals(pings(spark, data_dir))
    return join_dimension(totals, stations(spark, data_dir), "station", "inner")


# --- jobs -------------------------------------------------------------------

def station_log_typed(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed fields of the ping log; bad lines are set aside (see
    :func:`station_log_rejects`) or, with ``on_error="fail"``, fail the job."""
    return pings(spark, data_dir, on_error)


def station_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ping lines that the typed load rejects, with the reason."""
    return rejected(parse_pings(read_table(spark, data_dir, "station_pings")))


def dwell_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time each phone spent at each station, with entry and exit counts."""
    return dwell_totals(pings(spark, data_dir))


def dwell_time_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell per phone and station from entry-exit pairs only; unmatched
    events count as ``unpaired`` instead of shifting the total."""
    return paired_dwell(pings(spark, data_dir))


def station_visits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct phones that entered each station, by hour of entry."""
    return hourly_visits(pings(spark, data_dir))


def station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often phones move from one station to the next, for every pair of stations."""
    return moves(pings(spark, data_dir))


def station_dwell_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell totals with the coordinates of their (known) stations."""
    return located_dwell(spark, data_dir).select("phone", "station", "dwell", "x", "y")


def phone_top2_stations(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each phone's two stations with the longest stay, with coordinates.

    Unknown stations drop out before ranking; a station listed twice gives two
    candidates. Ties go by station, then x, then y (nulls last).
    """
    order = [F.col("dwell").desc(), F.col("station").asc(), F.col("x").asc_nulls_last(),
             F.col("y").asc_nulls_last()]
    ranked = ranking.top_n_per_group(located_dwell(spark, data_dir), ["phone"], order, n)
    return ranked.select("phone", "rank", "station", "dwell", "x", "y", "balanced")
