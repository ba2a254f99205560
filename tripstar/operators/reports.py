"""Business reports over the trip fact and its dimensions.

Each report is a grouped aggregate over the fact (partial aggregation before
the shuffle, so a dominant zone or payment method costs nothing extra) joined
to dimensions that were size-checked for broadcast.  Money is summed exactly
in cents.  Rankings are numbered over the already aggregated groups, a few
rows per label, never over trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.money import cents, exact_avg, exact_sum
from tripstar.functions.time import utc_wall_clock
from tripstar.operators.star import broadcast_if_small


def _place(measure: str, label: str) -> Column:
    """Dense 1..n numbering: measure descending, label ascending, NULL label last."""
    w = Window.orderBy(F.col(measure).desc(), F.col(label).asc_nulls_last())
    return F.row_number().over(w).cast("int")


def _with_payment(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    dim = broadcast_if_small(dim_payment.select("payment_type_sk", "payment_type"))
    return fact.join(dim, on="payment_type_sk", how="left")


def _with_zone(fact: DataFrame, dim_zone: DataFrame, role: str) -> DataFrame:
    dim = broadcast_if_small(
        dim_zone.select(
            F.col("zone_sk").alias(f"{role}_zone_sk"),
            F.col("zone_id").alias(f"{role}_zone_id"),
            F.col("borough"),
            F.col("zone1"),
            F.col("zone2"),
        )
    )
    return fact.join(dim, on=f"{role}_zone_sk", how="left")


def payment_preference(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Trips per payment method, most used first."""
    agg = _with_payment(fact, dim_payment).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return agg.select("payment_type", "trips", _place("trips", "payment_type").alias("place"))


def payment_fare_revenue(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Fare revenue per payment method, highest first."""
    agg = _with_payment(fact, dim_payment).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("fare_revenue")
    )
    return agg.select(
        "payment_type",
        "trips",
        "fare_revenue",
        _place("fare_revenue", "payment_type").alias("place"),
    )


def borough_revenue(fact: DataFrame, dim_zone: DataFrame, role: str = "pickup") -> DataFrame:
    """Total revenue per pickup (or drop-off) borough, highest first."""
    agg = _with_zone(fact, dim_zone, role).groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_revenue")
    )
    return agg.select(
        "borough", "trips", "total_revenue", _place("total_revenue", "borough").alias("place")
    )


def monthly_avg_distance(fact: DataFrame) -> DataFrame:
    """Mean kilometres per stored (year, month)."""
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), exact_avg("trip_distance").alias("avg_distance")
    )


def monthly_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, passengers, exact revenues and mean duration and speed per stored month."""
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("passenger_count").cast("long")).alias("passengers"),
        exact_sum("fare_amount").alias("fare_revenue"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_sum("extra_charge").alias("extra_revenue"),
        exact_avg("trip_duration").alias("avg_duration"),
        exact_avg("average_speed").alias("avg_speed"),
    )


def monthly_payment_mix(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Share of each payment method in each month's trips."""
    per = _with_payment(fact, dim_payment).groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    month = Window.partitionBy("year", "month")
    return per.select(
        "year",
        "month",
        "payment_type",
        "trips",
        (F.col("trips") / F.sum("trips").over(month)).alias("share"),
    )


def pickup_zone_trip_counts(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips per pickup zone."""
    per = (
        _with_zone(fact, dim_zone, "pickup")
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), "borough", "zone1", "zone2")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_revenue"))
    )
    everything = Window.partitionBy()
    return per.select(
        "zone_id",
        "borough",
        "zone1",
        "zone2",
        "trips",
        "total_revenue",
        (F.col("trips") / F.sum("trips").over(everything)).alias("share"),
    )


def zone_pair_revenue(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per (pickup zone, drop-off zone)."""
    ids = broadcast_if_small(dim_zone.select("zone_sk", "zone_id"))
    pu = ids.select(F.col("zone_sk").alias("pickup_zone_sk"), F.col("zone_id").alias("pickup_zone_id"))
    do = ids.select(
        F.col("zone_sk").alias("dropoff_zone_sk"), F.col("zone_id").alias("dropoff_zone_id")
    )
    return (
        fact.join(pu, on="pickup_zone_sk", how="left")
        .join(do, on="dropoff_zone_sk", how="left")
        .groupBy("pickup_zone_id", "dropoff_zone_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("trip_distance").alias("avg_distance"),
        )
    )


def fare_revenue_by_label(trips: DataFrame, payment_labels: DataFrame) -> DataFrame:
    """Fare revenue per payment label, trips matched by code (no surrogate keys).

    ``payment_labels`` holds one (payment_type_id, payment_type) per code.
    """
    labels = broadcast_if_small(payment_labels)
    agg = (
        trips.join(labels, trips["payment_id"] == labels["payment_type_id"], how="left")
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount").alias("fare_revenue"))
    )
    return agg.select(
        "payment_type",
        "trips",
        "fare_revenue",
        _place("fare_revenue", "payment_type").alias("place"),
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance by pickup weekday (1 = Monday) and hour.

    Times are read as UTC wall clock, the way they are stored.
    """
    ntz = utc_wall_clock(F.col("pickup_datetime"))
    weekday = ((F.dayofweek(ntz) + 5) % 7 + 1).cast("int")
    return (
        fact.select(
            weekday.alias("weekday"),
            F.hour(ntz).alias("hour"),
            "total_amount",
            "trip_distance",
        )
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("trip_distance").alias("avg_distance"),
        )
    )


def borough_flows(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Trips and revenue from each pickup borough to each drop-off borough."""
    boroughs = broadcast_if_small(dim_zone.select("zone_sk", "borough"))
    pu = boroughs.select(
        F.col("zone_sk").alias("pickup_zone_sk"), F.col("borough").alias("pickup_borough")
    )
    do = boroughs.select(
        F.col("zone_sk").alias("dropoff_zone_sk"), F.col("borough").alias("dropoff_borough")
    )
    return (
        fact.join(pu, on="pickup_zone_sk", how="left")
        .join(do, on="dropoff_zone_sk", how="left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("total_amount").alias("total_revenue"),
            exact_avg("trip_distance").alias("avg_distance"),
        )
    )


def partial_totals(fact: DataFrame) -> DataFrame:
    """Trips and exact sums by stored month, payment method and pickup zone.

    A month has at most as many rows as there are pairs of method and zone, and the
    rows of several months add up, so the business questions need no trip again.
    """
    return fact.groupBy("year", "month", "payment_type_sk", "pickup_zone_sk").agg(
        F.count(F.lit(1)).alias("trips"),
        cents("fare_amount").alias("fares"),
        cents("total_amount").alias("totals"),
        cents("trip_distance").alias("kilometres"),
    )


def business_answers(totals: DataFrame, dim_payment: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """The four business questions from ``partial_totals``, one row for each label or month.

    Returns ``question``, ``label``, ``year``, ``month``, ``trips``, ``value`` and
    ``place``; the answers equal those of the reports of the same names over the fact.
    """
    trips, none = F.sum("trips").alias("trips"), F.lit(None).cast("int")
    money = lambda c: F.sum(c).cast("double")
    paid = _with_payment(totals, dim_payment).groupBy(F.col("payment_type").alias("label"))
    zones = _with_zone(totals, dim_zone, "pickup").groupBy(F.col("borough").alias("label"))
    ranked = {
        "payment_preference": paid.agg(trips, F.sum("trips").cast("double").alias("value")),
        "payment_fare_revenue": paid.agg(trips, money("fares").alias("value")),
        "borough_revenue": zones.agg(trips, money("totals").alias("value")),
    }
    out = totals.groupBy("year", "month").agg(trips, (money("kilometres") / F.sum("trips")).alias("value"))
    out = out.select(F.lit("monthly_avg_distance").alias("question"), F.lit(None).cast("string").alias("label"), "year", "month", "trips", "value", none.alias("place"))
    for question, df in ranked.items():
        row = [F.lit(question).alias("question"), "label", none.alias("year"), none.alias("month"), "trips", "value", _place("value", "label").alias("place")]
        out = out.unionByName(df.select(*row))
    return out
