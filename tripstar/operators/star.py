"""Star-schema assembly: dimension lookups for trips and the fact projection.

Dimensions are joined with a broadcast only after their row count has been
checked against a limit; a larger dimension falls back to a shuffle join (with
adaptive execution splitting skewed keys).  The zone dimension plays two
roles, so its columns are renamed per role before each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows are within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


FACT_MEASURES = [
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "extra_charge",
    "trip_duration",
    "average_speed",
    "year",
    "month",
]


def _role(dim_zone: DataFrame, prefix: str) -> DataFrame:
    return dim_zone.select(
        F.col("zone_id").alias(f"{prefix}_zone_id"),
        F.col("zone_sk").alias(f"{prefix}_zone_sk"),
        F.col("borough").alias(f"{prefix}_borough"),
    )


def resolve_keys(
    trips: DataFrame,
    dim_zone: DataFrame,
    dim_payment: DataFrame,
    dim_type: DataFrame,
    check_size: bool = True,
) -> DataFrame:
    """Left-join trips to the dimensions by code; unmatched codes give NULL keys.

    Adds pickup_zone_sk, pickup_borough, dropoff_zone_sk, dropoff_borough,
    payment_type_sk, payment_type, trip_type_sk and trip_type.  Every trip row
    is kept exactly once (dimension codes are unique).
    """
    b = broadcast_if_small if check_size else (lambda d: d)
    pu = b(_role(dim_zone, "pickup"))
    do = b(_role(dim_zone, "dropoff"))
    pay = b(dim_payment.select("payment_type_id", "payment_type_sk", "payment_type"))
    typ = b(dim_type.select("trip_type_id", "trip_type_sk", "trip_type"))
    return (
        trips.join(pu, on="pickup_zone_id", how="left")
        .join(do, on="dropoff_zone_id", how="left")
        .join(pay, trips["payment_id"] == pay["payment_type_id"], how="left")
        .drop("payment_type_id")
        .join(typ, on="trip_type_id", how="left")
    )


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Project resolved trips to the fact's 16 columns (no surrogate key yet)."""
    return resolved.select(
        F.col("deterministic_hash_key").alias("trip_id"),
        "pickup_zone_sk",
        "dropoff_zone_sk",
        "trip_type_sk",
        "payment_type_sk",
        *FACT_MEASURES,
    )


def labelled_facts(fact: DataFrame, dim_zone: DataFrame, dim_payment: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Facts with the labels of the members that their keys point to, NULL for a NULL key."""
    pickup = dim_zone.select(F.col("zone_sk").alias("pickup_zone_sk"), F.col("borough").alias("pickup_borough"))
    dropoff = dim_zone.select(F.col("zone_sk").alias("dropoff_zone_sk"), F.col("borough").alias("dropoff_borough"))
    return (
        fact.join(pickup, on="pickup_zone_sk", how="left")
        .join(dropoff, on="dropoff_zone_sk", how="left")
        .join(dim_payment.select("payment_type_sk", "payment_type"), on="payment_type_sk", how="left")
        .join(dim_type.select("trip_type_sk", "trip_type"), on="trip_type_sk", how="left")
    )
