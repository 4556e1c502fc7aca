"""Session helpers: a sensible local session and the shared scratch folder for lineage cuts."""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, app_name: str = "keyedlog",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Without ``master`` the session keeps the one that spark-submit or the defaults give.  Size
    ``spark.sql.shuffle.partitions`` to the data; AQE coalesces small partitions and splits
    skewed ones at run time.  ``driver_memory`` only takes effect when this call starts the JVM
    (in local mode the driver also runs the tasks).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so the data survives the
    loss of any executor.  Only a local session, whose tasks share one disk, gets a temporary
    folder when the setting is absent.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyedlog-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "before running jobs that stage intermediate tables")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/keyedlog-{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever file system the path names."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(named)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and return the re-read frame.

    The frame is cached while it is checkpointed: an eager checkpoint runs one job to count and
    another to save, and the second then reads the cached blocks instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


_scopes = threading.local()


@contextmanager
def scratch_scope(spark: SparkSession):
    """Delete, on exit, the staging folders that :func:`stage` created inside the block.

    For jobs that write their output before the block ends (a micro-batch, a daily run), so
    that scratch space does not grow with the number of runs.  Only folders created here are
    removed.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    made: list[str] = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)


def stage(df: DataFrame, label: str, partition_by: list[str] | None = None,
          keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Unlike :func:`cut_lineage` the staged table is columnar and can be partition-pruned, which
    is what iterative jobs that read one slice per step need.  With ``keep`` the folder outlives
    the enclosing :func:`scratch_scope`: a job's result, read after the scope has ended.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    stack = getattr(_scopes, "stack", None)
    if stack and not keep:
        stack[-1].append(path)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
