"""JSON-lines output and input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes JSON lines; ``errorifexists`` fails if the folder exists,
    ``append`` adds files next to earlier output. Row order within the
    written files follows the frame's order."""
    df.write.mode(mode).json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads JSON lines under a fixed schema (no inference)."""
    return spark.read.schema(schema).json(path)
