"""Session settings and the shared work folder.

Jobs that write tables, reports or streaming state put them under the folder the
cluster names in ``spark.checkpoint.dir``; that setting is read from the session. A
session that has none gets a fresh folder of its own, which only makes sense on a
single machine (tests, local runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "trendlens") -> SparkSession:
    """A session tuned for these jobs: adaptive execution (coalescing and skew
    splitting at run time), UTC session time, checkpoints removed after use, no web
    UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it has none.

    The setting is taken from the Spark conf or the context. When neither names a
    folder and Spark runs in local mode, a new folder is made and registered; on a
    cluster a missing setting is an error, because a machine-local folder is not
    visible to the executors."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        return current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="trendlens-")
    if not current.isDefined():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "trendlens", job, uuid.uuid4().hex)


# Target bytes of input per shuffle partition when sizing from the input.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_stats(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """Number of files and total bytes under the given paths, from file-system
    metadata (nothing is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            files += summary.getFileCount()
            total += summary.getLength()
    return files, total


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under the given paths, from file-system metadata."""
    return input_stats(spark, *paths)[1]


def size_shuffles_for(spark: SparkSession, *paths: str, target: int = TARGET_PARTITION_BYTES) -> int:
    """Raise spark.sql.shuffle.partitions so that the input spreads to about
    ``target`` bytes per partition (never lowering the current setting), and let
    adaptive execution merge what turns out smaller. Returns the setting."""
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(current, -(-input_bytes(spark, *paths) // target))
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    return wanted
