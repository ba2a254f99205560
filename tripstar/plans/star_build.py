"""Build silver trips, dimensions and the fact in one Spark application, unwritten.

This is the refresh's logic for a single batch of source tables (all trips as
one batch, lookup files in name order) kept as DataFrames, for reports and
checks that need the star schema but not its storage.  The measured trips are
checkpointed once to the shared checkpoint folder: the fence passes scan them
repeatedly and the checkpoint both cuts the lineage and survives executor
loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.lookups import normalize_payment, normalize_trip_type, normalize_zone
from tripstar.functions.trips import measured_trips
from tripstar.operators.dedup import dedup_by_key, one_trip_per_key
from tripstar.operators.keys import assign_surrogate_keys
from tripstar.operators.quantiles import chained_fence_filter
from tripstar.operators.star import fact_rows, resolve_keys
from tripstar.session import reliable_checkpoint, spread

KEY = "deterministic_hash_key"
FENCED_MEASURES = ("trip_distance", "trip_duration", "average_speed")


@dataclass
class Tables:
    """The five source tables."""
    trips: DataFrame
    zones: DataFrame
    payments: DataFrame
    types: DataFrame
    control: DataFrame


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The five source tables of a folder of Parquet files."""

    def read(name: str) -> DataFrame:
        """One source table of the folder."""
        return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

    return Tables(
        trips=read("taxi_trips"),
        zones=read("taxi_zones"),
        payments=read("payment_types"),
        types=read("trip_types"),
        control=read("fetch_control"),
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    return reliable_checkpoint(df)


def measured(trips: DataFrame) -> DataFrame:
    """Typed, keyed, valid, measured trips of the whole table, checkpointed."""
    return checkpointed(measured_trips(spread(trips)))


def fenced(measured_df: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Chained distance, duration and speed fences over one batch."""
    survivors, _ = chained_fence_filter(measured_df, FENCED_MEASURES, relative_error=relative_error)
    return survivors


def chained_fences(trips: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Exact lower and upper fence of each chained pass, without writing anything.

    The passes run over a cache of the three measures, 24 bytes a trip, which is given
    back before this returns.  A pass that no trip reached has no bounds.
    """
    values = trips.select(*FENCED_MEASURES).persist()
    try:
        _, passes = chained_fence_filter(values, FENCED_MEASURES)
    finally:
        values.unpersist()
    return {p.column: p.fences[0][-2:] if p.fences else (None, None) for p in passes}


def fenced_unwritten(trips: DataFrame) -> DataFrame:
    """``fenced`` for trips that haven't been written: the fences become plain filters of one more pass."""
    for column, (low, high) in chained_fences(trips).items():
        trips = trips.where((F.col(column) >= F.lit(low)) & (F.col(column) <= F.lit(high)))
    return trips


def first_file_rows(norm: DataFrame, code: str) -> DataFrame:
    """Insert-only loading of lookup files in name order: each code's first file wins.

    NULL codes are dropped; all rows of the winning file are kept.
    """
    rows = norm.where(F.col(code).isNotNull())
    first = rows.groupBy(code).agg(F.min("file_name").alias("__first"))
    return rows.join(first, on=code).where(F.col("file_name") == F.col("__first")).drop("__first")


def silver_lookups(t: Tables) -> dict[str, DataFrame]:
    """The three lookups as the insert-only silver load keeps them."""
    return {
        "zone": first_file_rows(normalize_zone(t.zones), "zone_id").drop("file_name"),
        "payment": first_file_rows(
            normalize_payment(t.payments, keep=("file_name",)), "payment_type_id"
        ).drop("file_name"),
        "type": first_file_rows(
            normalize_trip_type(t.types, keep=("file_name",)), "trip_type_id"
        ).drop("file_name"),
    }


DIM_SPECS = {
    "zone": ("zone_id", "zone_sk", ("borough", "service_zone", "zone1", "zone2")),
    "payment": ("payment_type_id", "payment_type_sk", ("payment_type",)),
    "type": ("trip_type_id", "trip_type_sk", ("trip_type",)),
}


def dimension(silver: DataFrame, kind: str, numbered: bool = True) -> DataFrame:
    """One member per code (smallest attributes, NULL first) with surrogate keys.

    ``numbered`` assigns keys as the lake does (dense, above zero); otherwise
    the code itself serves as the key, which is as unique and stable and
    needs no extra jobs for an unwritten star.
    """
    code, sk, attrs = DIM_SPECS[kind]
    one = dedup_by_key(silver.select(code, *attrs), code, order=attrs)
    if not numbered:
        return one.select(F.col(code).cast("long").alias(sk), code, *attrs)
    return assign_surrogate_keys(one, code, sk, 0).select(sk, code, *attrs)


@dataclass
class Star:
    """Silver trips, one row per key, the dimensions and the fact."""
    silver: DataFrame
    trips: DataFrame  # one row per content key
    dim_zone: DataFrame
    dim_payment: DataFrame
    dim_type: DataFrame
    fact: DataFrame


def build_star(t: Tables, relative_error: float = 0.0, trip_keys: bool = False) -> Star:
    """Silver trips (one batch), one row per key, dimensions and the fact.

    The fact gets ``trip_sk`` only with ``trip_keys``; reports do not need it.
    """
    silver = fenced(measured(t.trips), relative_error)
    one = one_trip_per_key(silver, KEY)
    lk = silver_lookups(t)
    dz, dp, dt = (dimension(lk[k], k, numbered=False) for k in ("zone", "payment", "type"))
    fact = fact_rows(resolve_keys(one, dz, dp, dt))
    if trip_keys:
        fact = assign_surrogate_keys(fact, "trip_id", "trip_sk", 0)
        fact = fact.select("trip_sk", *[c for c in fact.columns if c != "trip_sk"])
    return Star(silver, one, dz, dp, dt, fact)
