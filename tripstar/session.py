"""Session helpers: where jobs keep their working tables, and a local session.

Jobs that write tables (a lake, staged copies, stream checkpoints) keep them
under the shared folder the cluster names in ``spark.checkpoint.dir``.  Only
a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local runs if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tripstar-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tripstar/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (UTC, adaptive execution)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tripstar")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields too few partitions.

    A large table arrives in many file splits and is left as it is (no extra
    shuffle); a file with a single row group would otherwise put every later
    per-row step (hashing, fences) into one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# Partitions that one task writes side by side; a writer takes a few megabytes.
OPEN_WRITERS = 64


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Let tasks keep a file open for each partition that they write, instead of sorting their rows first.

    Sorting whole source records by month takes more memory than a task has once its input
    is large, and then moves them to disk and back.  Beyond ``OPEN_WRITERS`` partitions
    Spark sorts what is left.  Bucketed tables are sorted all the same.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_WRITERS))


# Parquet options for tables of trips: keys and times take a tenth less room than by default.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def short_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps to Parquet in 8 bytes instead of 12, to the same microsecond."""
    return setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage and survives executor loss, and later passes read only the
    columns they need from the Parquet files.
    """
    path = work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_checkpoint(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``reliable_checkpoint`` in ``buckets`` parts by ``key``: joins with tables dealt alike don't shuffle it."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, "dealt")
    name = f"dealt_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
    with short_timestamps(spark):
        writer.options(path=path, **COMPACT).saveAsTable(name, format="parquet")
    return spark.table(name)
