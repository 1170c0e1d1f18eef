"""Session helpers: a configured SparkSession and per-run work folders.

Jobs that write (streams, checkpoints, landing tables) take their folders from
``spark.checkpoint.dir``, which a cluster points at shared storage.  Only when
that setting is missing on a local master does the library fall back to a fresh
private folder under the system temp directory, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eddyline", **conf: str) -> SparkSession:
    """Return a session with the settings every job here expects (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, read from the session.

    ``spark.checkpoint.dir`` wins; then a directory already given to
    ``SparkContext.setCheckpointDir``.  Without either, a local master gets a new
    private folder (set on the context so later calls agree); any other master
    raises, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="eddyline-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}eddyline/{name}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Lower a numeric session setting to ``limit`` within the block; a lower one stays."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), limit)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def one_partition_per_core(spark: SparkSession):
    """Shuffle into no more partitions than the cluster has cores, for streams started within.

    Every micro-batch opens and commits the state of each partition, however few rows it
    has, so a stream of many small batches spends most of its time on spare partitions.
    """
    return at_most(spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)


def few_listing_tasks(spark: SparkSession):
    """List folders in a few tasks for each core; by default each of up to 10,000 folders is a task of its own."""
    return at_most(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def kept_on_disk(df: DataFrame) -> DataFrame:
    """Persist a shuffled table on the executors' disks, small partitions merged; ``unpersist`` it after use.

    By default Spark merges none in a persisted table, so that a small one stays in hundreds of tasks and files.
    """
    conf, merge = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(merge)
    conf.set(merge, "true")
    try:
        return df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(merge, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``eddyline`` importable in Python workers (once per application).

    Jobs whose pandas functions live in this package call this before running
    them.  Where the package is installed on every node this is harmless.
    """
    import zipfile

    import eddyline

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(eddyline.__file__))
    parent = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="eddyline-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
