"""Sketches keep their error, add up, and give a batch that is read again the same fences."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripstar.operators.sketches import fence_history, merged, sketched, with_fences
from tripstar.plans import flows
from tripstar.plans.jobs import all_months
from tripstar.plans.lake import Lake
from tripstar.plans.star_build import read_tables
from tripstar.session import work_dir
from tripstar.sources import landing


def ranks_hold(values: list[float], p: float, found: float) -> bool:
    """Whether some place of ``found`` among the sorted values lies within 1% of place ``p * n``."""
    low = sum(v < found for v in values) + 1
    high = sum(v <= found for v in values)
    wanted, margin = p * len(values), 0.01 * len(values)
    return low <= wanted + margin and high >= wanted - margin


def test_merged_sketches_keep_the_allowed_error(spark):
    draw = random.Random(4)
    rows = [(b, draw.lognormvariate(b, 2)) for b in range(5) for _ in range(2000 * (b + 1))] + [(0, 1.0)] * 3000
    df = spark.createDataFrame(rows, "batch int, v double").repartition(7)
    apart = sketched(df, "v", ["batch"])
    for r in with_fences(apart).collect():
        values = [v for b, v in rows if b == r["batch"]]
        assert r["n"] == len(values) and ranks_hold(values, 0.25, r["q1"]) and ranks_hold(values, 0.75, r["q3"])
    whole = with_fences(merged(apart, [])).first()
    values = [v for _, v in rows]
    assert whole["n"] == len(values) and ranks_hold(values, 0.25, whole["q1"]) and ranks_hold(values, 0.75, whole["q3"])
    assert whole["upper_fence"] == pytest.approx(whole["q3"] + 1.5 * (whole["q3"] - whole["q1"]))


def test_groups_without_numbers_have_no_fences(spark):
    df = spark.createDataFrame([(1, None), (2, math.nan), (3, 5.0)], "batch int, v double")
    found = {r["batch"]: (r["n"], r["q1"], r["q3"]) for r in with_fences(sketched(df, "v", ["batch"])).collect()}
    assert found == {1: (0, None, None), 2: (1, math.inf, math.inf), 3: (1, 5.0, 5.0)}


def test_history_points_out_the_batch_recorded_in_another_unit(spark):
    rows = [(b, float(v) * (1000 if b == 4 else 1)) for b in range(1, 11) for v in range(1, 101)]
    fences = with_fences(sketched(spark.createDataFrame(rows, "batch_id long, v double"), "v", ["batch_id"]))
    found = {r["batch_id"]: r["outside_history"] for r in fence_history(fences.withColumn("measure", F.lit("v"))).collect()}
    assert found.pop(4) == 1.0 and set(found.values()) == {0.0}


def test_a_replay_uses_the_stored_fences(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    lake = Lake(spark, work_dir(spark, "sketches"))
    flows.source_to_bronze(lake, flows.Sources(t.trips, t.zones, t.payments, t.types, all_months(t.trips)))
    write = lake.write_batches

    def stop(*args):
        raise InterruptedError

    lake.write_batches = stop
    with pytest.raises(InterruptedError):
        flows.refresh_silver_trips(lake)
    before = lake.stored_fences().drop("sketch").orderBy("batch_id", "pass").collect()
    lake.write_batches = write
    flows.refresh_silver_trips(lake)
    assert len(before) == 3 and lake.stored_fences().drop("sketch").orderBy("batch_id", "pass").collect() == before
    silver, speed = lake.read("silver.green_trip"), before[-1]
    assert silver.count() == silver.where(F.col("average_speed").between(speed["lower_fence"], speed["upper_fence"])).count() > 0


def test_an_unchanged_month_is_known_without_reading_its_files(spark, monkeypatch):
    trips = read_tables(spark, tables_dir("sf0.001")).trips.where("year = 2024")
    folder, read = f"{work_dir(spark, 'digests')}/trips", []
    digests = landing._digests
    monkeypatch.setattr(landing, "_digests", lambda rows, months: read.append(months) or digests(rows, months))

    def land(rows):
        read.clear()
        landing.land_trip_months(spark, all_months(trips), rows, folder)
        return {r["f"] for r in spark.read.parquet(folder).select(F.col("_metadata.file_path").alias("f")).distinct().collect()}

    first = land(trips)
    assert land(trips) == first and len(read) == 1  # the source only
    changed = land(trips.where("month <> 3 or VendorID = 2"))
    assert len(read) == 1 and {f for f in first ^ changed if "month=03" not in f} == set() and first != changed
