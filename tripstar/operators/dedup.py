"""One row per key, chosen deterministically.

Both functions aggregate: each task reduces its own copies of a key before the
shuffle, so a key holding a large share of all rows costs one row per task, not
one task holding all its rows.  ``dedup_by_key`` takes any columns, but a minimum
over a struct makes Spark sort each task's rows by key; ``one_trip_per_key`` hashes
them, which the trips' numeric columns allow.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column | str] = (),
    newest_first: str | None = None,
) -> DataFrame:
    """Keep one row per key.

    ``newest_first`` names a numeric column (a batch id) whose largest value
    wins first; then the ``order`` columns ascending, NULL first; remaining
    columns break any tie so the result never depends on partitioning.
    Columns and their order are unchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    named = [f"__o{i}" for i in range(len(order_cols))]
    lead = []
    if newest_first is not None:
        lead.append((-F.col(newest_first)).alias("__newest"))
    rest = [c for c in df.columns if c not in keys]
    pick = F.min(
        F.struct(*lead, *[c.alias(n) for c, n in zip(order_cols, named)], *[F.col(c) for c in rest])
    ).alias("__pick")
    won = df.groupBy(*keys).agg(pick)
    return won.select(*[F.col(k) for k in keys], *[F.col(f"__pick.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def one_trip_per_key(trips: DataFrame, key: str) -> DataFrame:
    """Keep one row per content key: newest ``batch_id`` if there is one, then smallest year and month.

    A content key fixes all of a trip's columns but these three, and none of them is
    text, so that the minimum of each column gives the trip.  Batch, year and month
    go into one long, whose minimum names the row that wins.
    """
    batched = "batch_id" in trips.columns
    newest = -F.col("batch_id") if batched else F.lit(0).cast("long")
    place = F.shiftleft(newest, 20) + F.col("year") * 16 + F.col("month")
    fixed = [c for c in trips.columns if c not in (key, "batch_id", "year", "month")]
    won = trips.groupBy(key).agg(F.min(place).alias("__place"), *[F.min(c).alias(c) for c in fixed])
    month = F.col("__place").bitwiseAND((1 << 20) - 1)
    won = won.withColumns({"year": F.shiftright(month, 4).cast("int"), "month": month.bitwiseAND(15).cast("int")})
    if batched:
        won = won.withColumn("batch_id", -F.shiftright("__place", 20))
    return won.select(*trips.columns)
