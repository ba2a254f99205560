"""Column logic for trip records: typing, content key, validity rules, measures.

All of it is built-in Spark expressions, so a whole silver run stays inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.time import instant_as_utc_text, wall_clock_to_instant

# Miles to kilometres, as the trip measures define it.
MILES_TO_KM = 1.60934

# Raw column -> (typed name, type); times are handled separately.
_TYPED = [
    ("PULocationID", "pickup_zone_id", "int"),
    ("DOLocationID", "dropoff_zone_id", "int"),
    ("payment_type", "payment_id", "int"),
    ("trip_type", "trip_type_id", "int"),
    ("passenger_count", "passenger_count", "int"),
    ("trip_distance", "trip_distance", "double"),
    ("fare_amount", "fare_amount", "double"),
    ("total_amount", "total_amount", "double"),
    ("year", "year", "int"),
    ("month", "month", "int"),
]

# Fields of the content key, in key order.
HASHED_FIELDS = [
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_id",
    "trip_type_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
]
KEY_SEPARATOR = "||"


def cast_trips(raw: DataFrame, keep: tuple[str, ...] = ("created_on",)) -> DataFrame:
    """Type raw trip records under their silver names.

    Values that do not fit a type become NULL rather than failing the job;
    ``keep`` lists pass-through columns (the bronze load time by default, and
    ``batch_id`` in the flows) that are kept when present.
    """
    types = dict(raw.dtypes)
    fields = {f.name: f.dataType for f in raw.schema.fields}
    cols = [
        wall_clock_to_instant(F.col("lpep_pickup_datetime"), fields["lpep_pickup_datetime"]).alias(
            "pickup_datetime"
        ),
        wall_clock_to_instant(
            F.col("lpep_dropoff_datetime"), fields["lpep_dropoff_datetime"]
        ).alias("dropoff_datetime"),
    ]
    for src, dst, typ in _TYPED:
        c = F.col(src)
        cols.append((c if types[src] == typ else c.try_cast(typ)).alias(dst))
    cols += [F.col(c) for c in keep if c in types]
    return raw.select(*cols)


def _key_text(name: str, dtype: str) -> Column:
    c = F.col(name)
    text = instant_as_utc_text(c) if dtype == "timestamp" else c.cast("string")
    return F.coalesce(text, F.lit(""))


def content_key(df: DataFrame) -> Column:
    """SHA-256 hex of the ten hashed fields joined by '||', NULL as ''."""
    types = dict(df.dtypes)
    parts = [_key_text(c, types[c]) for c in HASHED_FIELDS]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def add_content_key(df: DataFrame, name: str = "deterministic_hash_key") -> DataFrame:
    """Prepend the content key column to a frame of typed trips."""
    rest = [c for c in df.columns if c != name]
    return df.select(content_key(df).alias(name), *rest)


def validity_rules() -> dict[str, Column]:
    """The eleven rules a trip must pass; a NULL operand breaks a rule."""
    def positive(c: str) -> Column:
        """The column is greater than zero; NULL counts as not."""
        return F.coalesce(F.col(c) > 0, F.lit(False))

    return {
        "pickup_time_present": F.col("pickup_datetime").isNotNull(),
        "dropoff_time_present": F.col("dropoff_datetime").isNotNull(),
        "pickup_zone_present": F.col("pickup_zone_id").isNotNull(),
        "dropoff_zone_present": F.col("dropoff_zone_id").isNotNull(),
        "payment_present": F.col("payment_id").isNotNull(),
        "trip_type_present": F.col("trip_type_id").isNotNull(),
        "passengers_positive": positive("passenger_count"),
        "distance_positive": positive("trip_distance"),
        "fare_positive": positive("fare_amount"),
        "total_positive": positive("total_amount"),
        "dropoff_after_pickup": F.coalesce(
            F.col("dropoff_datetime") > F.col("pickup_datetime"), F.lit(False)
        ),
    }


def keep_valid(df: DataFrame) -> DataFrame:
    """Rows passing every validity rule; the rest are dropped silently."""
    return df.where(reduce(and_, validity_rules().values()))


def add_measures(df: DataFrame) -> DataFrame:
    """Kilometres, minutes, speed and extra charge, rounded to two places.

    Speed is taken from the already rounded kilometres and minutes and is
    NULL for a zero duration.  Durations count whole seconds of each time.
    """
    km = F.round(F.col("trip_distance") * F.lit(MILES_TO_KM), 2)
    seconds = F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")
    minutes = F.round(seconds / F.lit(60.0), 2)
    out = df.withColumn("trip_distance", km).withColumn("trip_duration", minutes)
    return out.withColumn(
        "average_speed",
        F.round(F.try_divide(F.col("trip_distance"), F.col("trip_duration") / F.lit(60.0)), 2),
    ).withColumn("extra_charge", F.round(F.col("total_amount") - F.col("fare_amount"), 2))


def measured_trips(raw: DataFrame, keep: tuple[str, ...] = (), buckets: int = 0) -> DataFrame:
    """Raw records -> typed, keyed, valid, measured trips (no fences).

    With ``buckets`` the trips are dealt by their key over that many partitions.  The typed
    fields are moved and the key, which is longer than all of them, is made again after that.
    """
    typed = keep_valid(cast_trips(raw, keep=keep))
    if buckets:
        typed = typed.repartition(buckets, content_key(typed))
    return add_measures(add_content_key(typed))
