"""Load each new landed file exactly once, with Structured Streaming.

A file source with ``trigger(availableNow=True)`` processes every file it has
not seen and stops; its checkpoint remembers the files, so a rerun loads
nothing and a restart after a crash replays the unfinished micro-batch.  Each
micro-batch is written with a static overwrite of its own
``batch_id=N`` folder, so a replayed micro-batch replaces, never duplicates,
what an interrupted attempt wrote.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.session import unsorted_partitions


@dataclass
class LoadResult:
    """Batch ids written by one load run."""
    batches: list[int] = field(default_factory=list)


def load_new_files(
    spark: SparkSession,
    *,
    fmt: str,
    source_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
    max_files_per_batch: int | None = None,
) -> LoadResult:
    """Append every not-yet-loaded file of ``source_dir`` to ``table_dir``.

    Rows get ``file_name`` (the file's full path) and ``created_on`` (one load
    time per run) and land in ``table_dir/batch_id=<micro-batch + 1>``.
    Columns of the files outside ``schema`` are ignored; partition folders
    named in ``schema`` (year=..., month=...) are read from the path.  A file counts
    as new by its path alone, however old its time stamp is.
    """
    run_micros = int(time.time() * 1_000_000)
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    reader = reader.option("maxFileAge", "36500d")  # Spark skips files a week older than the newest otherwise
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.load(source_dir).select(
        *[F.col(f.name) for f in schema.fields],
        F.col("_metadata.file_path").alias("file_name"),
        F.timestamp_micros(F.lit(run_micros)).alias("created_on"),
    )
    result = LoadResult()

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch over its own batch folder."""
        batch_id = epoch_id + 1
        writer = batch.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with unsorted_partitions(batch.sparkSession):  # a session of the stream's own
            writer.parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")
        result.batches.append(batch_id)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result
