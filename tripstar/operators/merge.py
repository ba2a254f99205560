"""Keyed merges expressed as joins: insert-only, type 1 upsert, fact upsert.

These are pure DataFrame functions.  ``tripstar.plans.lake`` writes their
results back to Parquet, rewriting only what changed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.keys import assign_surrogate_keys, current_max


def insert_only(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key the target lacks (``new_rows``) appended to the target.

    Never updates and does not deduplicate the source.  A NULL key never
    matches, so such rows are always inserted.
    """
    return target.unionByName(new_rows(target, source, key))


def new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is absent from the target (anti join on distinct keys)."""
    known = target.select(key).where(F.col(key).isNotNull()).distinct()
    return source.join(known, on=key, how="left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    sk: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Type 1 upsert: one source row per key overwrites attributes (NULLs too).

    Matched keys keep their surrogate key, new keys get fresh ones above the
    current maximum, target keys absent from the source stay as they are.
    Output columns: sk, key, attributes.
    """
    cols = [sk, key, *attributes]
    t = target.select(*cols).alias("t")
    s = source.select(key, *attributes).where(F.col(key).isNotNull()).alias("s")
    joined = t.join(s, on=F.col(f"t.{key}") == F.col(f"s.{key}"), how="full_outer")
    in_source = F.col(f"s.{key}").isNotNull()
    merged = joined.select(
        F.col(f"t.{sk}").alias(sk),
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
        *[
            F.when(in_source, F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
            for a in attributes
        ],
    )
    kept = merged.where(F.col(sk).isNotNull())
    fresh = merged.where(F.col(sk).isNull()).drop(sk)
    numbered = assign_surrogate_keys(fresh, key, sk, current_max(target, sk))
    return kept.unionByName(numbered.select(*cols))


def upsert_rows(
    target: DataFrame, source: DataFrame, key: str, sk: str
) -> tuple[DataFrame, DataFrame]:
    """Rows to write for a keyed upsert of whole rows, and the matched target rows.

    Returns ``(upserted, replaced)``: ``upserted`` is every source row with
    its surrogate key (kept for matched keys, fresh above the target's maximum
    for new ones); ``replaced`` is the target rows those source rows replace.
    Source keys must be distinct and non-NULL.
    """
    cols = target.columns
    known = target.select(key, sk)
    matched = source.join(known, on=key, how="inner")
    fresh = source.join(known.select(key), on=key, how="left_anti")
    numbered = assign_surrogate_keys(fresh, key, sk, current_max(target, sk))
    upserted = matched.select(*cols).unionByName(numbered.select(*cols))
    replaced = target.join(source.select(key), on=key, how="left_semi").select(*cols)
    return upserted, replaced


def upsert_whole(target: DataFrame, source: DataFrame, key: str, sk: str) -> DataFrame:
    """The full table after a whole-row upsert on ``key``."""
    upserted, _ = upsert_rows(target, source, key, sk)
    untouched = target.join(source.select(key), on=key, how="left_anti").select(*target.columns)
    return untouched.unionByName(upserted.select(*target.columns))
