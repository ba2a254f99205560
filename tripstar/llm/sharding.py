"""Sharding by longest-processing-time scheduling.

Groups of rows that must stay together are taken from the largest to the
smallest, and each goes to the shard with the least so far, found with a heap.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import number_within, read_table, staged

#: Leading binary digits of a group's size that the schedule looks at.
_DIGITS = 14
#: Rows that are numbered together in one sort.
_NUMBERED = 200_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Place ``(size, count)`` groups, largest first, on the least-loaded shard.

    Returns ``(size, first, last, shard)``: of the groups of one size, those
    numbered ``first`` to ``last`` - 1 go to ``shard``.  Full turns, in which every
    shard gets one group of the same size, are taken at once after the loads have
    come within less than one group of each other; single steps would end alike.
    """
    loads = [(0, s) for s in range(shards)]
    placed = []
    for size, count in sorted(sizes, reverse=True):
        taken = [0] * shards
        left = count
        while left:
            if left >= shards and loads[0][0] + size > max(loads)[0]:
                turns = left // shards
                loads = [(load + turns * size, s) for load, s in loads]
                taken = [t + turns for t in taken]
                left -= turns * shards
                heapq.heapify(loads)
                continue
            load, s = loads[0]
            heapq.heapreplace(loads, (load + size, s))
            taken[s] += 1
            left -= 1
        at = 0
        for s, n in enumerate(taken):
            if n:
                placed.append((size, at, at + n, s))
                at += n
    return placed


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal the rows of ``docs`` (``doc_id``, ``text``) to shards of nearly equal bytes; equal texts stay together.

    A row's size is the UTF-8 length of its text plus 1.  Null counts as an empty
    text and goes with the empty ones.  Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, which counts a shard's rows from 0.

    The driver sees the distinct group sizes with their counts, not the groups: groups
    of one size are alike to the schedule.  Sizes from 16 KB on are rounded down by less
    than 1 part in 8192, which leaves under 400,000 distinct ones in any table.
    """
    spark = docs.sparkSession
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.sha2(data, 256).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = staged(rows, "text-sizes")
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    groups = groups.withColumn("cut", F.greatest(F.length(F.bin("bytes")) - _DIGITS, F.lit(0)))
    groups = staged(groups.select("text_key", F.expr("shiftleft(shiftright(bytes, cut), cut)").alias("total")), "text-groups")
    sizes = [tuple(r) for r in groups.groupBy("total").count().collect()]
    columns = ["of_size", "first", "last", "shard"]
    plan = spark.createDataFrame(
        pd.DataFrame(schedule(sizes, shards), columns=columns, dtype="int64"), "of_size long, first long, last long, shard long"
    )
    buckets = 1 + sum(n for _, n in sizes) // _NUMBERED
    numbered = number_within(groups, "total", [F.col("text_key")], F.xxhash64("text_key"), "turn", buckets)
    placed = numbered.join(
        plan, F.expr("total = of_size and turn >= first and turn < last")
    ).select("text_key", F.col("shard").cast("int"))
    sharded = staged(rows.join(placed, "text_key"), "sharded")
    buckets = 1 + sharded.count() // shards // _NUMBERED
    return number_within(sharded, "shard", [F.col("row")], F.xxhash64("row"), "slot", buckets).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text in one shard."""
    placed = shard_by_size(read_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
