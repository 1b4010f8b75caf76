"""Intermediate tables in the shared folder, removed when a job no longer needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import work_dir


class Scratch:
    """Tables that one operator call writes to cut lineage.

    ``save`` writes a DataFrame as Parquet under the folder of
    ``spark.checkpoint.dir`` and reads it back, so later steps neither recompute it
    nor depend on one executor's disk. On leaving the ``with`` block every table is
    deleted except those saved with ``keep=True``, which the returned result reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        for path in self._made:
            self._delete(path)

    def save(self, df: DataFrame, part: str, keep: bool = False) -> DataFrame:
        path = work_dir(self.spark, f"{self.name}-{part}")
        if not keep:
            self._made.append(path)
        # Texts take a third less room than with Spark's default.
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a saved table before the block ends, to free disk early."""
        for path in [p for p in self._made if any(p in f for f in df.inputFiles())]:
            self._delete(path)
            self._made.remove(path)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
