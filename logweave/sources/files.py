"""Text output split by key: one folder per key value, lines in a given order."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_text_by_key(df: DataFrame, path: str, key: str, order: Sequence[str],
                      value_col: str = "value", mode: str = "overwrite") -> None:
    """Writes ``value_col`` as text lines under ``<path>/<key>=<value>/``.

    Rows are hash-partitioned by key so one task writes each key's folder, and
    sorted by ``(key, *order)`` inside each task, which both satisfies the
    partitioned writer and keeps the lines of a folder in ``order``. Meant for
    keys with few rows each (such as a top-n per key).
    """
    (df.repartition(key)
       .sortWithinPartitions(key, *order)
       .select(key, value_col)
       .write.mode(mode).partitionBy(key).text(path))


def read_text_by_key(spark: SparkSession, path: str, key: str,
                     rank_col: str = "rank") -> DataFrame:
    """Reads folders written by :func:`write_text_by_key` back as
    ``(key, rank, value)``, rank being the 1-based line order in the folder."""
    df = (spark.read.schema(f"value string, {key} string").text(path)
          .withColumn("_file", F.input_file_name())
          .withColumn("_pos", F.monotonically_increasing_id()))
    w = Window.partitionBy(key).orderBy("_file", "_pos")
    return df.select(key, F.row_number().over(w).cast("int").alias(rank_col), "value")


def replace_days(df: DataFrame, path: str, day: str = "day") -> None:
    """Writes rows to a table with one folder per day; only the days in ``df`` are replaced."""
    (df.repartition(day).write.partitionBy(day).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
