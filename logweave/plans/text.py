"""Word frequencies over a feed of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import token_positions, tokens
from logweave.sources.tables import read_table


def words(lines: DataFrame, col: str = "value", keep_empty: bool = True) -> DataFrame:
    """One ``word`` row per token of every line."""
    return lines.select(F.explode(tokens(col, keep_empty)).alias("word"))


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` over all lines (map-side combined, so frequent words
    do not concentrate in one task)."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(lines: DataFrame, support: float, col: str = "value") -> DataFrame:
    """Tokens whose count is at least ``support * N / 2``, N the token total.

    Every token above ``support * N`` is reported, none below half of it, and
    counts are exact. The total is a scalar subquery over the per-word counts,
    whose shuffle Spark reuses rather than tokenising the lines again.
    """
    counts = count_words(lines, col)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(support / 2.0))


# --- jobs -------------------------------------------------------------------

def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_feed")


def text_tokens(spark: SparkSession, data_dir: str, keep_empty: bool = True) -> DataFrame:
    """One row per token: ``seq`` of the line, 0-based ``pos``, ``word``."""
    exploded = feed(spark, data_dir).select(
        "seq", F.inline(token_positions("value", keep_empty)))
    return exploded.select("seq", F.col("pos").cast("int").alias("pos"), "word")


def word_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over all lines, most frequent first, ties by word."""
    return count_words(feed(spark, data_dir)).orderBy(F.col("count").desc(),
                                                      F.col("word").asc())


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Frequent tokens of the feed at ``support`` (see :func:`frequent_words`)."""
    return frequent_words(feed(spark, data_dir), support)
