"""Streaming sinks and how to read their final state.

* Append: Parquet file sink; exactly-once through the checkpoint and the
  sink's own commit log.
* Changelog: each micro-batch's changed rows are written under
  ``batch_id=<n>`` (a retried batch overwrites its own folder); the current
  table is the latest row per key. Writes are proportional to the changes.
* Snapshot: each micro-batch writes the complete result under
  ``batch_id=<n>``; the current table is the newest snapshot.
* Versioned state: a job folds each batch into the previous version of a
  state table and writes version ``v=<batch_id>``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Sequence

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.session import OwnFolders, path_exists
from logweave.streaming.log_table import LogTable

BatchFn = Callable[[DataFrame, int], None]

#: Versions of a complete result or state that stay. A restart needs the last two, and a
#: reader that began with one of them has until the next but one to end.
KEPT_VERSIONS = 4


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_append(stream: DataFrame, target: str, checkpoint: str,
                 trigger: dict | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Appends every row to a Parquet table at ``target``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(target)


def start_batches(stream: DataFrame, fn: BatchFn, checkpoint: str, output_mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Runs ``fn(batch, batch_id)`` on every micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def write_batch(df: DataFrame, target: str, batch_id: int) -> str:
    """Writes one batch's rows under ``batch_id=<n>``, replacing only that folder; returns its path.

    A batch without rows leaves an empty table there, so that it counts as the newest.
    """
    path = f"{target.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def at_once(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Runs the writes of one batch side by side and returns their results; small ones mostly wait.

    All have ended when it returns or raises the error of one.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    return [write.result() for write in running]


def start_changelog(stream: DataFrame, target: str, checkpoint: str,
                    output_mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    """Writes each batch's emitted rows (changed rows in update mode)."""
    return start_batches(stream, lambda b, i: write_batch(b, target, i), checkpoint,
                         output_mode, trigger)


def start_snapshots(stream: DataFrame, target: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Writes the complete result table after every batch, and removes older ones of this run."""
    own = OwnFolders()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        own.add(write_batch(batch, target, batch_id))
        own.keep_newest(batch.sparkSession, KEPT_VERSIONS)

    return start_batches(stream, per_batch, checkpoint, "complete", trigger)


def latest_rows(spark: SparkSession, target: str, keys: Sequence[str],
                cols: Sequence[str]) -> DataFrame:
    """The newest row per key of a changelog (a mergeable max per key)."""
    df = spark.read.parquet(target)
    last = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in cols])).alias("_l")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col("_l")[c].alias(c) for c in cols])


def newest_version(spark: SparkSession, path: str, key: str) -> int:
    """The largest n with a completely written folder ``<path>/<key>=<n>``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = (s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())
    found = sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{key}=")), reverse=True)
    for n in found:
        if path_exists(spark, f"{path.rstrip('/')}/{key}={n}/_SUCCESS"):
            return n
    raise FileNotFoundError(f"no complete {key} folder in {path}")


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete snapshot, without its batch id; it may have no rows."""
    newest = newest_version(spark, target, "batch_id")
    return spark.read.parquet(f"{target.rstrip('/')}/batch_id={newest}")


def register_table(spark: SparkSession, name: str, target: str | LogTable) -> DataFrame:
    """Exposes a sink's table to SQL as a temporary view named ``name``."""
    df = target.read(spark) if isinstance(target, LogTable) else spark.read.parquet(target)
    if "batch_id" in df.columns:
        df = df.drop("batch_id")
    df.createOrReplaceTempView(name)
    return df


def all_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every batch's rows, with ``batch_id``."""
    df = spark.read.parquet(target)
    return df.withColumn("batch_id", df["batch_id"].cast("bigint"))


class VersionedState:
    """A state table with one version per micro-batch under ``<path>/v=<n>``.

    Versions written in this run go once newer ones have replaced them.
    """

    def __init__(self, path: str, schema: str):
        self.path = path.rstrip("/")
        self.schema = schema
        self._own = OwnFolders()

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """Version ``version``; empty before the first batch. A version that should be
        there but isn't is an error: going on without it would forget the state."""
        if version < 0:
            return spark.createDataFrame([], self.schema)
        path = f"{self.path}/v={version}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"state version {path} is missing or incomplete")
        return spark.read.schema(self.schema).parquet(path)

    def write(self, df: DataFrame, version: int) -> None:
        path = f"{self.path}/v={version}"
        df.write.mode("overwrite").parquet(path)
        self._own.add(path)
        self._own.keep_newest(df.sparkSession, KEPT_VERSIONS)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest version; it may have no rows."""
        return self.read(spark, newest_version(spark, self.path, "v"))


def drain(query: StreamingQuery, timeout_s: float = 600.0) -> None:
    """Waits for a query started with an ``availableNow`` trigger to finish
    all input present at its start; raises the query's error if it failed."""
    if not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
