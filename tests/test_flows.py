"""Multi-run refresh behaviour on a small lake built here from the sf0.001 tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripstar import schemas as S
from tripstar.operators import reports
from tripstar.plans import flows
from tripstar.plans.jobs import (
    checkpointed,
    compare_snapshots,
    diagnostics_star_checks,
    snapshot,
)
from tripstar.plans.lake import TABLES, Lake
from tripstar.plans.star_build import read_tables

FIRST_ZONE_FILE = "landing/trip_zone/trip_zone.csv"


class Stop(Exception):
    """Stands for a job that dies after a write, before recording progress."""


def held_back(control, year: str, month: str):
    hit = (F.col("year") == year) & (F.col("month") == month)
    return control.withColumn("enabled", F.when(hit, False).otherwise(F.col("enabled")))


def frozen(lake: Lake) -> dict:
    """Checkpointed copies of every table and the control table."""
    out = {name: checkpointed(lake.read(name)) for name in TABLES}
    out["fetch_control"] = checkpointed(flows.control_table(lake))
    return out


def new_lake(spark) -> Lake:
    return Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=os.environ.get("TMPDIR", "/tmp")))


@pytest.fixture(scope="module")
def runs(spark):
    """Run 1: 2024-12 held back, first zone file only. Run 2: both arrive. Run 3: nothing new."""
    t = read_tables(spark, tables_dir("sf0.001"))
    lake = new_lake(spark)
    first = flows.Sources(
        t.trips,
        t.zones.where(F.col("file_name") == FIRST_ZONE_FILE),
        t.payments,
        t.types,
        held_back(t.control, "2024", "12"),
    )
    flows.refresh(lake, first, relative_error=0.0)
    after_first = frozen(lake)
    second = flows.Sources(t.trips, t.zones, t.payments, t.types, t.control)
    flows.refresh(lake, second, relative_error=0.0)
    after_second = frozen(lake)
    digest_second = snapshot(lake)
    flows.refresh(lake, flows.Sources(t.trips, t.zones, t.payments, t.types), relative_error=0.0)
    digest_third = snapshot(lake)
    return dict(
        t=t, lake=lake, first=first, s1=after_first, s2=after_second, d2=digest_second,
        d3=digest_third,
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_first_run_fills_every_table(runs):
    for name in TABLES:
        assert runs["s1"][name].count() > 0, name


def test_landed_months_are_disabled_and_missing_ones_stay(runs):
    ctl = {(r.year, r.month): r.enabled for r in runs["s1"]["fetch_control"].collect()}
    assert ctl[("2024", "11")] is False and ctl[("2024", "12")] is False
    assert ctl[("2025", "01")] is True and ctl[("2025", "02")] is True
    ctl2 = {(r.year, r.month): r.enabled for r in runs["s2"]["fetch_control"].collect()}
    assert ctl2[("2024", "12")] is False


def test_star_schema_is_consistent(runs):
    checks = {r.check_name: r.violations for r in diagnostics_star_checks(runs["lake"]).collect()}
    assert checks and all(v == 0 for v in checks.values()), checks


def test_new_month_adds_only_its_trips_and_keeps_keys(runs):
    before, after = runs["s1"]["gold.fact_trips"], runs["s2"]["gold.fact_trips"]
    assert rows(before) <= rows(after)
    added = after.join(before.select("trip_id"), "trip_id", "left_anti")
    assert {(r.year, r.month) for r in added.select("year", "month").distinct().collect()} == {
        (2024, 12)
    }
    assert after.select("trip_sk").distinct().count() == after.count()
    bronze_growth = runs["s2"]["bronze.green_trip"].count() - runs["s1"]["bronze.green_trip"].count()
    assert bronze_growth == runs["t"].trips.where("year = 2024 AND month = 12").count()


def test_late_zones_join_the_dimension_but_old_facts_keep_null_keys(runs):
    dim = runs["s2"]["gold.dim_zone"]
    late = {r.zone_id for r in dim.where("zone_id >= 266").collect()}
    assert {266, 267, 268} <= late
    silver = runs["s2"]["silver.green_trip"].select(
        F.col("deterministic_hash_key").alias("trip_id"), "pickup_zone_id", "month", "year"
    )
    old = runs["s2"]["gold.fact_trips"].join(silver, ["trip_id", "year", "month"])
    keyed = old.where("pickup_zone_id IN (266, 267, 268) AND pickup_zone_sk IS NOT NULL")
    assert keyed.where("NOT (year = 2024 AND month = 12)").count() == 0


def test_rerun_with_nothing_new_changes_nothing(runs):
    lake = runs["lake"]
    same = compare_snapshots(lake, runs["d2"], runs["d3"], "unchanged").collect()
    assert all(r.unchanged for r in same), [r.table_name for r in same if not r.unchanged]


def test_tables_are_partitioned_as_declared(runs):
    lake = runs["lake"]
    assert all(n.startswith("year=") for n in lake.fs.list_names(lake.path("gold.fact_trips"))
               if not n.startswith("_"))
    assert all(n.startswith("batch_id=") for n in lake.fs.list_names(lake.path("silver.green_trip"))
               if not n.startswith("_"))


def test_replay_after_a_stop_equals_a_clean_run(spark, runs):
    lake = new_lake(spark)
    original, stopped = lake.record_done, []

    def stop(name, batch_id):
        if name not in stopped:  # every flow stops once, after its write
            stopped.append(name)
            raise Stop(name)
        return original(name, batch_id)

    lake.record_done = stop
    for _ in range(3):  # silver, then dimensions, then the fact
        with pytest.raises(Stop):
            flows.refresh(lake, runs["first"], relative_error=0.0)
    flows.refresh(lake, runs["first"], relative_error=0.0)
    assert {"silver.green_trip", "silver.zone", "gold.dim_zone", "gold.fact_trips"} < set(stopped)
    replayed = frozen(lake)
    for name in TABLES:
        if name.startswith("bronze"):
            continue
        cols = [c for c in replayed[name].columns if c not in ("created_on", "modified_on")]
        assert rows(replayed[name].select(cols)) == rows(runs["s1"][name].select(cols)), name
        assert replayed[name].count() == runs["s1"][name].count(), name


def bronze_batches(spark, lake: Lake, trips, months):
    """Write trips of the given (year, month)s as bronze batches 1, 2, ... in that order."""
    ids = spark.createDataFrame(
        [(y, m, i) for i, (y, m) in enumerate(months, start=1)], "year int, month int, batch_id long"
    )
    rows = trips.join(ids, ["year", "month"]).select(
        *S.TRIP_SOURCE_COLUMNS, "year", "month", "file_name",
        F.current_timestamp().alias("created_on"), "batch_id",
    )
    lake.declare()
    lake.write_batches("bronze.green_trip", rows)


def test_catch_up_equals_one_batch_per_run(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    months = [(2024, 1), (2024, 2), (2024, 3)]
    together, apart = new_lake(spark), new_lake(spark)
    bronze_batches(spark, together, t.trips, months)
    flows.refresh_silver_trips(together, relative_error=0.0)
    for i in range(1, len(months) + 1):
        bronze_batches(spark, apart, t.trips, months[:i])
        flows.refresh_silver_trips(apart, relative_error=0.0)
    cols = [c for c in together.read("silver.green_trip").columns
            if c not in ("created_on", "modified_on")]
    a = together.read("silver.green_trip").select(cols)
    b = apart.read("silver.green_trip").select(cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert set(together.batches("silver.green_trip")) == {1, 2, 3}


def recounted(lake: Lake) -> set[tuple]:
    """The answers counted from every stored fact."""
    fact, payments, zones = (lake.read(f"gold.{name}") for name in ("fact_trips", "dim_payment", "dim_zone"))
    out = {("monthly_avg_distance", None, *r[:3], round(r[3], 9), None) for r in reports.monthly_avg_distance(fact).collect()}
    for r in reports.payment_preference(fact, payments).collect():
        out.add(("payment_preference", r[0], None, None, r[1], r[1], r[2]))
    for name, df in (("payment_fare_revenue", reports.payment_fare_revenue(fact, payments)), ("borough_revenue", reports.borough_revenue(fact, zones))):
        out |= {(name, r[0], None, None, r[1], round(r[2], 9), r[3]) for r in df.collect()}
    return out


def test_stored_answers_follow_new_months_and_moved_trips(runs):
    lake = runs["lake"]
    stored = lambda: {(*r[:5], round(r["value"], 9), r["place"]) for r in flows.stored_answers(lake).collect()}
    assert stored() == recounted(lake)
    fact = checkpointed(lake.read("gold.fact_trips"))
    moved = fact.where("year = 2024 and month = 11").drop("trip_sk").withColumn("month", F.lit(12))
    changed = flows.upsert_fact(lake, moved)
    assert changed == {(2024, 11): 0, (2024, 12): 0}
    flows.renew_answers(lake)  # finds both months by their number of facts
    assert stored() == recounted(lake) and not any(r[2:4] == (2024, 11) for r in stored())
    back = fact.where("year = 2024 and month = 11").drop("trip_sk")
    flows.renew_answers(lake, flows.upsert_fact(lake, back.withColumn("fare_amount", F.col("fare_amount") + 1)))
    assert stored() == recounted(lake)


def test_a_refresh_reports_months_without_a_file(runs):
    again = flows.refresh(runs["lake"], flows.Sources(runs["t"].trips, runs["t"].zones, runs["t"].payments, runs["t"].types))
    assert again.months.missing == [("2025", "01"), ("2025", "02")] and not again.missing_lookups and not again.facts_added


def test_independent_flows_all_end_before_a_failure_is_raised():
    done = []

    def fail() -> None:
        raise Stop

    with pytest.raises(Stop):
        flows.together(fail, lambda: done.append(1), lambda: done.append(2))
    assert sorted(done) == [1, 2]
