"""Declared table schemas, keys and partition columns.

Every table of the lake is declared here once.  Writers conform their output
to these schemas and readers use them, so a missing table reads as an empty
DataFrame of the right shape and a stray source column never leaks in.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, NTZ, B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType] | tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType(
        [T.StructField(f[0], f[1], f[2] if len(f) > 2 else True) for f in fields]
    )


# The twenty columns of a monthly trip source file, in file order.
TRIP_SOURCE = _schema(
    ("VendorID", I),
    ("lpep_pickup_datetime", NTZ),
    ("lpep_dropoff_datetime", NTZ),
    ("store_and_fwd_flag", S),
    ("RatecodeID", L),
    ("PULocationID", I),
    ("DOLocationID", I),
    ("passenger_count", L),
    ("trip_distance", D),
    ("fare_amount", D),
    ("extra", D),
    ("mta_tax", D),
    ("tip_amount", D),
    ("tolls_amount", D),
    ("ehail_fee", D),
    ("improvement_surcharge", D),
    ("total_amount", D),
    ("payment_type", L),
    ("trip_type", L),
    ("congestion_surcharge", D),
)
TRIP_SOURCE_COLUMNS = [f.name for f in TRIP_SOURCE.fields]

# Landing folders are named year=YYYY/month=MM; they read back as integers.
LANDING_PARTITIONS = _schema(("year", I), ("month", I))
LINEAGE = _schema(("file_name", S), ("created_on", TS))
BATCH = _schema(("batch_id", L))

BRONZE_TRIP = T.StructType(TRIP_SOURCE.fields + LANDING_PARTITIONS.fields + LINEAGE.fields)

# Lookup CSVs: every field is text.
ZONE_SOURCE = _schema(("LocationID", S), ("Borough", S), ("Zone", S), ("service_zone", S))
PAYMENT_SOURCE = _schema(("payment_type_code", S), ("payment_type", S))
TYPE_SOURCE = _schema(("trip_type", S), ("description", S))

BRONZE_ZONE = T.StructType(ZONE_SOURCE.fields + LINEAGE.fields)
BRONZE_PAYMENT = T.StructType(PAYMENT_SOURCE.fields + LINEAGE.fields)
BRONZE_TYPE = T.StructType(TYPE_SOURCE.fields + LINEAGE.fields)

# Typed trip records, before keys and measures.
TRIP_TYPED = _schema(
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("pickup_zone_id", I),
    ("dropoff_zone_id", I),
    ("payment_id", I),
    ("trip_type_id", I),
    ("passenger_count", I),
    ("trip_distance", D),
    ("fare_amount", D),
    ("total_amount", D),
    ("year", I),
    ("month", I),
)
TRIP_KEYED = T.StructType([T.StructField("deterministic_hash_key", S)] + TRIP_TYPED.fields)
TRIP_MEASURED = T.StructType(
    TRIP_KEYED.fields
    + _schema(("trip_duration", D), ("average_speed", D), ("extra_charge", D)).fields
)
AUDIT = _schema(("created_on", TS), ("modified_on", TS))

SILVER_TRIP = T.StructType(TRIP_MEASURED.fields + AUDIT.fields)
SILVER_ZONE = _schema(
    ("zone_id", I),
    ("borough", S),
    ("zone1", S),
    ("zone2", S),
    ("service_zone", S),
    ("created_on", TS),
    ("modified_on", TS),
)
SILVER_PAYMENT = _schema(
    ("payment_type_id", I), ("payment_type", S), ("created_on", TS), ("modified_on", TS)
)
SILVER_TYPE = _schema(
    ("trip_type_id", I), ("trip_type", S), ("created_on", TS), ("modified_on", TS, False)
)

DIM_PAYMENT = _schema(("payment_type_sk", L), ("payment_type_id", I), ("payment_type", S))
DIM_TYPE = _schema(("trip_type_sk", L), ("trip_type_id", I), ("trip_type", S))
DIM_ZONE = _schema(
    ("zone_sk", L),
    ("zone_id", I),
    ("borough", S),
    ("service_zone", S),
    ("zone1", S),
    ("zone2", S),
)
FACT_TRIPS = _schema(
    ("trip_sk", L),
    ("trip_id", S),
    ("pickup_zone_sk", L),
    ("dropoff_zone_sk", L),
    ("trip_type_sk", L),
    ("payment_type_sk", L),
    ("pickup_datetime", TS),
    ("dropoff_datetime", TS),
    ("passenger_count", I),
    ("trip_distance", D),
    ("fare_amount", D),
    ("total_amount", D),
    ("extra_charge", D),
    ("trip_duration", D),
    ("average_speed", D),
    ("year", I),
    ("month", I),
)

# Trips that left the fact, with the keys and months they had there.
WITHDRAWN_TRIPS = _schema(("trip_id", S), ("trip_sk", L), ("year", I), ("month", I))

# Fences of each trip batch, with the sketches of the values that they were taken from.
TRIP_FENCES = _schema(
    ("measure", S), ("n", L), ("sketch", T.BinaryType()), ("q1", D), ("q3", D), ("lower_fence", D), ("upper_fence", D),
    ("batch_id", L), ("pass", I),
)

# Answers to the business questions, stored beside the gold tables.
ANSWERS = _schema(
    ("question", S), ("label", S), ("year", I), ("month", I), ("trips", L), ("value", D), ("place", I)
)

CONTROL = _schema(("year", S), ("month", S), ("enabled", B))


def columns(schema: T.StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]
