"""Interleaving sources by target weights with Pfair scheduling.

Each source is cut into blocks.  Block k of a source with weight w may start at
slot floor(k / w) and must start before slot ceil((k + 1) / w); of the blocks
that may start, the one with the earliest deadline goes next.  At every point of
the order each source is then less than one block away from its weight's share.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tripstar.llm.common import free_name, number_within, read_table

#: Blocks that the whole input is cut into, whatever its size.
BLOCKS = 50_000
#: Rows that are numbered together in one sort.
_NUMBERED = 5_000


def interleave(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int]]:
    """Order the blocks of all sources; returns ``(source, block)`` in turn.

    Once a source lacks a block that it could start, the others share its part by
    their weights.  Weights in proportion to ``blocks`` hold to the last block.
    """
    order: list[tuple[str, int]] = []
    done = dict.fromkeys(blocks, 0)
    while live := [s for s in sorted(blocks) if done[s] < blocks[s]]:
        parts = {s: max(1, round(weights[s] * 1e9)) for s in live}
        whole = sum(parts.values())
        first = dict(done)
        waiting = [(0, s) for s in live]  # by the slot from which the next block may start
        ready: list[tuple[int, str]] = []  # by deadline
        slot = 0
        while True:
            while waiting and waiting[0][0] <= slot and done[waiting[0][1]] < blocks[waiting[0][1]]:
                s = heapq.heappop(waiting)[1]
                heapq.heappush(ready, (-(-(done[s] - first[s] + 1) * whole // parts[s]), s))
            if waiting and waiting[0][0] <= slot:  # a source has run out
                break
            s = heapq.heappop(ready)[1]
            order.append((s, done[s]))
            done[s] += 1
            slot += 1
            heapq.heappush(waiting, ((done[s] - first[s]) * whole // parts[s], s))
    return order


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 1.0, source: str = "source"
) -> DataFrame:
    """Add ``position``, the place of each row in an order that mixes sources by weight.

    ``weights`` are target shares by source and need not add up to 1; a source that
    they lack gets weight 1.  They hold until the first source runs out.  Without
    ``weights`` a source weighs its number of blocks to the power ``smoothing``: at 1
    its share holds to the end, and below 1 small sources are heard early and run out.
    Every row keeps one place, counted from 0; rows without a source form one source named
    ''.  Rows of a source come in a hashed order, so that its copies lie apart.

    The driver sees one count for each source and at most ``BLOCKS`` blocks more.
    """
    spark = docs.sparkSession
    key, turn, place = free_name("source_key", docs), free_name("turn", docs), free_name("position", docs)
    docs = docs.withColumn(key, F.coalesce(F.col(source), F.lit("")))
    counts = {r[0]: r[1] for r in docs.groupBy(key).count().collect()}
    rows = max(1, sum(counts.values()) // BLOCKS)
    blocks = {s: -(-n // rows) for s, n in counts.items()}
    weights = {s: weights.get(s, 1.0) for s in counts} if weights else {s: n**smoothing for s, n in blocks.items()}
    plan, at = [], 0
    for s, b in interleave(blocks, weights):
        plan.append((s, b, at))
        at += min(rows, counts[s] - b * rows)
    frame = pd.DataFrame(plan, columns=["s", "b", "at"]).astype({"s": str, "b": "int64", "at": "int64"})
    of, block, start = (free_name(c, docs) for c in ("planned_source", "planned_block", "block_start"))
    starts = F.broadcast(spark.createDataFrame(frame, f"{of} string, {block} long, {start} long"))
    hashed = F.xxhash64(*[F.col(c) for c in docs.columns if not isinstance(docs.schema[c].dataType, MapType)])
    buckets = 1 + max(counts.values(), default=0) // _NUMBERED
    numbered = number_within(docs, key, [hashed], F.xxhash64(hashed), turn, buckets)
    same = (F.col(key) == F.col(of)) & (F.floor(F.col(turn) / rows) == F.col(block))
    placed = numbered.join(starts, same).withColumn(place, F.col(start) + F.col(turn) % rows)
    return placed.drop(key, turn, of, block, start)


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source") -> DataFrame:
    """The rows of ``docs`` sorted by the place that ``mix`` gives them, with their own columns."""
    place = free_name("position", docs)
    return mix(docs, weights, source=source).orderBy(place).drop(place)


def document_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a training order that mixes all sources."""
    return mix(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
