"""Session helpers: building a session, and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where a session without a configured shared folder keeps its fallback folder.
FALLBACK_CONF = "loadwright.shared.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loadwright", driver_memory: str = "4g") -> SparkSession:
    """A session configured the way the jobs expect: ANSI SQL, adaptive execution, UTC, no UI.

    A local session runs its tasks in the driver, so ``driver_memory`` is all that they have. It counts
    only for the first session of a process, which starts Spark.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach (HDFS,
    object store); unset, it is an error there. A local session without one gets
    a fresh local folder, created once and used for checkpoints and outputs.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(FALLBACK_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="loadwright-")
        spark.conf.set(FALLBACK_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run's outputs."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be inspected with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


