"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs use for checkpoints, sinks and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for correctness or plan quality and can be changed at
# run time, so they are applied to whatever session a job is handed.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "logweave") -> SparkSession:
    """A session for local runs and tests: UTC clock, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Select the RocksDB state store for streams started from now on; the default one keeps
    all state in memory. A restarted stream keeps the store of its checkpoint."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). When it
    is unset and Spark runs in local mode, a fresh folder is made for this
    process so tests and single-machine runs work; on a cluster an unset value
    is an error rather than a silent fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables")
    folder = tempfile.mkdtemp(prefix="logweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    The folder itself is not created; writers create it. Each call returns a
    different path so reruns never collide.
    """
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, leaf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


class OwnFolders:
    """The folders that a writer made in this run, which it may remove again."""

    def __init__(self):
        self._made: dict[str, None] = {}

    def add(self, path: str) -> None:
        self._made.pop(path, None)
        self._made[path] = None

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Remove a folder if it was made in this run; tells whether it was."""
        if path not in self._made:
            return False
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        del self._made[path]
        return True

    def keep_newest(self, spark: SparkSession, count: int) -> None:
        for path in list(self._made)[:-count]:
            self.remove(spark, path)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return _join(data_dir, f"{name}.parquet")
