"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin_utc(spark: SparkSession) -> None:
    """Instants are UTC and local values are derived with the policy zone, so
    the session zone must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def pass_few_rows(spark: SparkSession, most: int = 500) -> None:
    """Hand Python functions at most ``most`` rows at a time.  Rows that hold
    whole documents are large, and a batch is in memory several times over: as
    Spark's buffer, as Arrow data and as Python strings, in each running task."""
    now = int(spark.conf.get(BATCH_ROWS, "10000"))
    if not 0 < now <= most:
        spark.conf.set(BATCH_ROWS, str(most))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs that cut lineage or keep stream state need it; a cluster must set it
    to shared storage, since executors can be lost at any time.  Only a
    local-mode session without the setting gets a fresh folder of its own."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="slotwise-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir() or configured).rstrip("/")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it as Parquet to a new folder under the
    shared checkpoint root (until the session ends) and read it back, cutting its lineage for a table
    that several later branches read.  A lost executor only loses work that
    the written table already holds."""
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # the written table replaces the shuffles it came from
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this session made deleted when its file system closes."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
