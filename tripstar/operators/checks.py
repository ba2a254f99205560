"""Integrity checks of the star schema, each counting offending rows.

Every check is a grouped aggregate or an anti join on distinct keys, so the
checks scale with the fact like the refresh itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEYS = {
    "pickup_zone_sk": "zone",
    "dropoff_zone_sk": "zone",
    "payment_type_sk": "payment",
    "trip_type_sk": "type",
}


def rows_sharing(df: DataFrame, col: str, null_is_bad: bool = False) -> int:
    """Rows whose ``col`` value is held by another row too (or is NULL)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    bad = F.col("c") > 1
    if null_is_bad:
        bad = bad | F.col(col).isNull()
    row = counts.where(bad).agg(F.sum("c").alias("s")).collect()[0]
    return int(row["s"] or 0)


def star_checks(
    fact: DataFrame, dims: dict[str, tuple[DataFrame, str, str]], silver: DataFrame
) -> DataFrame:
    """(check_name, violations) for keys, foreign keys and fact completeness."""
    spark = fact.sparkSession
    dangling = 0
    for col, kind in FACT_KEYS.items():
        dim, _, sk = dims[kind]
        members = dim.select(F.col(sk).alias(col)).distinct()
        dangling += (
            fact.select(col).where(F.col(col).isNotNull()).join(members, on=col, how="left_anti").count()
        )
    dim_code = sum(rows_sharing(d, code) for d, code, _ in dims.values())
    dim_sk = sum(rows_sharing(d, sk, null_is_bad=True) for d, _, sk in dims.values())
    silver_keys = silver.select("deterministic_hash_key").distinct().count()
    rows = [
        ("fact_trip_id_repeated", rows_sharing(fact, "trip_id")),
        ("fact_trip_sk_bad", rows_sharing(fact, "trip_sk", null_is_bad=True)),
        ("fact_key_dangling", dangling),
        ("dim_code_repeated", dim_code),
        ("dim_sk_bad", dim_sk),
        ("fact_count_gap", abs(fact.count() - silver_keys)),
    ]
    return spark.createDataFrame(rows, "check_name string, violations bigint")
