"""Change reads over batch-partitioned tables.

Bronze and silver are append-only and every load writes one ``batch_id``
folder, so "what changed" is a partition filter: Spark prunes the scan to the
wanted folders instead of reading the table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_batch(df: DataFrame) -> DataFrame:
    """One row: the greatest batch_id (NULL when empty) and that batch's row count."""
    newest = df.agg(F.max("batch_id").alias("latest_batch"))
    counts = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        newest.join(counts, newest["latest_batch"] == counts["batch_id"], "left")
        .select(
            F.col("latest_batch").cast("long"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def rows_of_batches(df: DataFrame, first: int, last: int | None = None) -> DataFrame:
    """Rows with first <= batch_id <= last (last open when None)."""
    cond = F.col("batch_id") >= first
    if last is not None:
        cond = cond & (F.col("batch_id") <= last)
    return df.where(cond)


def newest_rows(df: DataFrame, newest: int | None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of the newest batch, optionally projected; nothing when there is none."""
    if newest is None:
        out = df.where(F.lit(False))
    else:
        out = df.where(F.col("batch_id") == newest)
    return out.select(*columns) if columns else out


def row_changes(old: DataFrame, new: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """What turns one version of a keyed table into another.

    A member of one version only gives a row ``insert`` or ``delete``; one whose
    ``values`` differ gives ``update_preimage`` with the old row and
    ``update_postimage`` with the new one.  NULL equals only NULL.  Keys must be unique and
    not NULL; columns are ``key``, ``change_type`` and the other columns of both.
    """
    others = [c for c in old.columns if c != key]
    pack = lambda df, side: df.select(F.col(key), F.struct(*others).alias(side))
    both = pack(old, "old").join(pack(new, "new"), on=key, how="full_outer")
    equal = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    change = lambda kind, side: F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{side}.{c}").alias(c) for c in others])
    found = (
        F.when(F.col("old").isNull(), F.array(change("insert", "new")))
        .when(F.col("new").isNull(), F.array(change("delete", "old")))
        .when(~equal, F.array(change("update_preimage", "old"), change("update_postimage", "new")))
    )
    return both.select(key, F.inline(found))
