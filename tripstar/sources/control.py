"""The fetch control table: which months to fetch, and marking them done.

The table holds one row per (year, month) as fixed-width text with an
``enabled`` flag.  It is small by nature (one row per calendar month), but
the operators below are ordinary DataFrame plans and never collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pending_months(control: DataFrame) -> DataFrame:
    """Enabled months numbered 1.. in (year, month) text order."""
    w = Window.orderBy("year", "month")
    return control.where(F.col("enabled")).select(
        F.row_number().over(w).cast("int").alias("fetch_order"), "year", "month"
    )


def mark_landed(control: DataFrame, landed: DataFrame) -> DataFrame:
    """Disable each control month present in ``landed`` (integer year, month).

    Matching is by numeric value ('2024', '03' matches 2024 and 3).  Rows are
    neither added nor removed, and applying it twice changes nothing.
    """
    months = landed.select(
        F.col("year").cast("int").alias("__y"), F.col("month").cast("int").alias("__m")
    ).distinct()
    # The distinct month list is tiny; adaptive execution broadcasts it at run time.
    hit = control.join(
        months,
        (F.col("year").try_cast("int") == F.col("__y"))
        & (F.col("month").try_cast("int") == F.col("__m")),
        how="left",
    )
    return hit.select(
        "year",
        "month",
        F.when(F.col("__y").isNotNull(), F.lit(False)).otherwise(F.col("enabled")).alias("enabled"),
    )

