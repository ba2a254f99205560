"""Column logic for the three lookups: integer codes, trimmed labels, zone split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code(c: str) -> Column:
    """A text code as int: surrounding white space ignored, junk -> NULL."""
    return F.trim(F.col(c)).try_cast("int")


def label(c: str) -> Column:
    """Leading and trailing spaces (U+0020 only) removed; tabs and case kept."""
    return F.trim(F.col(c).cast("string"))


def normalize_payment(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payment lookup rows as (payment_type_id int, payment_type trimmed)."""
    return df.select(
        code("payment_type_code").alias("payment_type_id"),
        label("payment_type").alias("payment_type"),
        *[F.col(k) for k in keep if k in df.columns],
    )


def normalize_trip_type(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip-type lookup rows as (trip_type_id int, trip_type trimmed description)."""
    return df.select(
        code("trip_type").alias("trip_type_id"),
        label("description").alias("trip_type"),
        *[F.col(k) for k in keep if k in df.columns],
    )


def split_zone_name(name: Column) -> tuple[Column, Column]:
    """First and second '/'-separated parts; the second is NULL without a '/'.

    Parts are not trimmed and any third part is lost.
    """
    parts = F.split(name, "/")
    return F.get(parts, 0), F.get(parts, 1)


def normalize_zone(df: DataFrame, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Zone lookup rows with an integer code, trimmed labels and the name split in two."""
    zone1, zone2 = split_zone_name(label("Zone"))
    return df.select(
        code("LocationID").alias("zone_id"),
        label("Borough").alias("borough"),
        zone1.alias("zone1"),
        zone2.alias("zone2"),
        label("service_zone").alias("service_zone"),
        *[F.col(k) for k in keep if k in df.columns],
    )
