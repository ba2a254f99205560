"""Stable surrogate keys for new natural keys.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
depends on partitioning.  Instead new keys are spread over hash buckets, the
small table of bucket sizes is turned into offsets on the Spark driver, and rows
are numbered inside their bucket.  The result is unique, dense from
``start + 1``, and the same for the same set of keys however the data is
partitioned, so a recomputed task reproduces its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hash buckets, and so the most rows of the offsets table that is broadcast; a
# hundred billion new keys give buckets of 1.5 million.
_BUCKETS = 1 << 16


def current_max(df: DataFrame, sk: str) -> int:
    """Largest surrogate key in use, 0 for an empty table."""
    row = df.agg(F.max(sk).alias("m")).collect()[0]
    return int(row["m"] or 0)


def extend_key_map(known: DataFrame, keys: DataFrame, key: str, sk: str) -> DataFrame:
    """The rows of ``keys`` that ``known`` lacks, numbered above its largest key.

    ``known`` holds (key, sk) pairs already handed out and is never renumbered;
    ``keys`` may repeat keys and hold NULLs, which get no surrogate key.
    """
    fresh = (
        keys.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .join(known.select(key), on=key, how="left_anti")
    )
    return assign_surrogate_keys(fresh, key, sk, current_max(known, sk))


def assign_surrogate_keys(new_rows: DataFrame, key: str, sk: str, start: int) -> DataFrame:
    """Add ``sk`` numbered from ``start + 1`` to rows with distinct ``key`` values.

    Keys are numbered in (bucket, key) order, buckets being a hash of the key.
    ``new_rows`` is computed twice: for the bucket sizes and for the rows.
    """
    spark = new_rows.sparkSession
    bucketed = new_rows.withColumn("__b", F.pmod(F.xxhash64(F.col(key)), F.lit(_BUCKETS)))
    sizes = sorted(
        (r["__b"], r["count"]) for r in bucketed.groupBy("__b").count().collect()
    )
    offsets, acc = [], start
    for b, c in sizes:
        offsets.append((b, acc))
        acc += c
    table = spark.createDataFrame(
        offsets,
        T.StructType([T.StructField("__b", T.LongType()), T.StructField("__off", T.LongType())]),
    )
    w = Window.partitionBy("__b").orderBy(F.col(key))
    return (
        bucketed.join(F.broadcast(table), "__b")
        .withColumn(sk, F.col("__off") + F.row_number().over(w))
        .drop("__b", "__off")
    )


def number_in_blocks(rows: DataFrame, key: str, sk: str, start: int, blocks: int) -> DataFrame:
    """Give each row without an ``sk`` one above ``start``, in a single pass over ``rows``.

    Rows are dealt by ``key``, which must be distinct, over a fixed number of ``blocks``.
    Each block has a range of numbers of its own and numbers its rows in order of their
    keys, so nothing has to be counted first.  The same rows get the same numbers
    again; numbers have gaps.
    """
    dealt = rows.repartition(blocks, key).sortWithinPartitions(key)
    return dealt.withColumn(sk, F.coalesce(F.col(sk), F.monotonically_increasing_id() + start + 1))
