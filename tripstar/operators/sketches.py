"""Approximate quartiles and fences from KLL sketches.

A sketch is a few kilobytes that stand for all values of a batch.  Sketches add up, so
the quartiles of a year follow from those of its batches without reading a trip again.
Two sketches of the same values can differ within the allowed error, which is why a
sketch that decides anything is stored and used again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.quantiles import FENCE_FACTOR, QUARTILES


def sketch_size(relative_error: float) -> int:
    """The size that keeps rank errors below a quarter of ``relative_error`` in 99 of 100 sketches.

    The whole ``relative_error`` is then all but never reached.  2.296 and 0.9723 are the
    constants of the published error bound of KLL sketches.
    """
    return min(65535, max(8, math.ceil((4 * 2.296 / relative_error) ** (1 / 0.9723))))


def sketched(df: DataFrame, column: str, group_cols: Sequence[str], relative_error: float = 0.01) -> DataFrame:
    """The group columns, ``n`` and ``sketch`` of the values of ``column`` in each group.

    NULLs are left out, and NaN counts as infinite.  A group without values has an empty sketch.
    """
    value = F.nanvl(F.col(column).cast("double"), F.lit(math.inf))
    sketch = F.kll_sketch_agg_double(value, sketch_size(relative_error))
    return df.groupBy(*group_cols).agg(F.count(column).alias("n"), sketch.alias("sketch"))


def merged(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows of ``sketched`` added up over coarser groups."""
    return sketches.groupBy(*group_cols).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))


def with_fences(sketches: DataFrame, k: float = FENCE_FACTOR) -> DataFrame:
    """Add ``q1``, ``q3``, ``lower_fence`` and ``upper_fence``, NULL for an empty sketch."""
    q1, q3 = (F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))) for p in QUARTILES)
    reach = k * (F.col("q3") - F.col("q1"))
    found = sketches.withColumns({"q1": q1, "q3": q3})
    return found.withColumns({"lower_fence": F.col("q1") - reach, "upper_fence": F.col("q3") + reach})


def share_outside(sketch: str, lower: float | None, upper: float | None) -> Column:
    """The approximate share of a sketch's values below ``lower`` or above ``upper``; NULL where a bound is NaN or None."""
    if lower is None or upper is None or math.isnan(lower) or math.isnan(upper):
        return F.lit(None).cast("double")
    below = F.kll_sketch_get_rank_double(sketch, F.lit(math.nextafter(lower, -math.inf)))
    return below + 1 - F.kll_sketch_get_rank_double(sketch, F.lit(upper))


def fence_history(fences: DataFrame) -> DataFrame:
    """Compare the fences of each batch with those of all batches together.

    ``fences`` has ``batch_id``, ``measure`` and the columns of ``with_fences``.  Adds
    ``history_lower`` and ``history_upper``, the fences that all values of the measure would
    give, and ``outside_history``, the share of the batch's values beyond them: a batch
    whose share is far above the others' was measured or recorded in another way.
    """
    lower = upper = outside = F.lit(None).cast("double")
    for whole in with_fences(merged(fences, ["measure"])).drop("sketch").collect():  # a row for each measure
        here, low, high = F.col("measure") == whole["measure"], whole["lower_fence"], whole["upper_fence"]
        lower, upper = F.when(here, low).otherwise(lower), F.when(here, high).otherwise(upper)
        outside = F.when(here & (F.col("n") > 0), share_outside("sketch", low, high)).otherwise(outside)
    return fences.select(
        "batch_id", "measure", "n", "q1", "q3", "lower_fence", "upper_fence",
        lower.alias("history_lower"), upper.alias("history_upper"), outside.alias("outside_history"),
    )
