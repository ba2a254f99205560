"""Jobs that stop at any write lose no row and hand out no key twice; loads miss no file and no text."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripstar import schemas as S
from tripstar.plans import flows
from tripstar.plans.lake import Lake
from tripstar.session import work_dir
from tripstar.sources.landing import land_lookup_files, land_trip_months
from tripstar.streaming.file_loads import load_new_files


@pytest.fixture
def lake(spark):
    lake = Lake(spark, work_dir(spark, "publishing"))
    lake.declare()
    return lake


def test_a_file_with_an_old_time_stamp_is_loaded_once(spark, tmp_path):
    source, table = tmp_path / "in", str(tmp_path / "table")

    def add(name: str, value: int, age_days: int) -> None:
        spark.createDataFrame([(value,)], "v int").coalesce(1).write.parquet(str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.name.startswith("part-"))
        source.mkdir(exist_ok=True)
        os.rename(part, source / f"{name}.parquet")
        then = datetime.now().timestamp() - age_days * 86400
        os.utime(source / f"{name}.parquet", (then, then))

    def load() -> None:
        schema = spark.createDataFrame([], "v int").schema
        load_new_files(
            spark, fmt="parquet", source_dir=str(source), schema=schema, table_dir=table, checkpoint_dir=str(tmp_path / "seen")
        )

    add("new", 1, 0)
    load()
    add("old", 2, 365)
    load()
    load()
    assert sorted(r["v"] for r in spark.read.parquet(table).collect()) == [1, 2]


def test_lookup_text_with_line_breaks_and_quotes_survives(spark, lake):
    # made-up labels with characters that CSV treats specially
    rows = [("1", 'two\nlines, "quoted"\r\nand \\ more', "trip_type/a.csv"), ("2", " spaces ", "trip_type/a.csv")]
    types = spark.createDataFrame(rows, "trip_type string, description string, file_name string")
    report = land_lookup_files(spark, {"type": types}, f"{lake.root}/landing").collect()
    assert [(r["row_count"], r["rows_equal"]) for r in report] == [(2, 2)]


def test_null_in_a_required_column_is_refused(spark, lake):
    row = [(1, "Street-hail", datetime(2024, 1, 1), None, 1)]
    names = [f.name for f in lake.read_schema("silver.type").fields]
    values = dict(zip(("trip_type_id", "trip_type", "created_on", "modified_on", "batch_id"), row[0]))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lake.read_schema("silver.type").fields)
    df = spark.createDataFrame([tuple(values.get(n) for n in names)], fields)
    with pytest.raises(Exception, match="NULL modified_on"):
        lake.write_batches("silver.type", df)


def test_a_failed_dimension_write_keeps_members_and_keys(spark, lake):
    names = S.columns(S.DIM_PAYMENT)
    dim = spark.createDataFrame([(1, 1, "Card"), (2, 2, "Cash")], S.DIM_PAYMENT).select(*names)
    lake.write_whole("gold.dim_payment", dim)
    before = sorted(map(tuple, lake.read("gold.dim_payment").collect()))
    broken = dim.withColumn("payment_type", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        lake.write_whole("gold.dim_payment", broken)
    assert sorted(map(tuple, lake.read("gold.dim_payment").collect())) == before
    lake.write_whole("gold.dim_payment", lake.read("gold.dim_payment").where("payment_type = 'Cash'"))
    assert [r["payment_type"] for r in lake.read("gold.dim_payment").collect()] == ["Cash"]


def facts(spark, rows: list[tuple[str, int]]):
    """Fact rows of December 2024 pickups, NULL but for the trip and its stored month."""
    known = {"trip_id": lambda r: r[0], "year": lambda r: 2024, "month": lambda r: r[1]}
    fields = [f for f in S.FACT_TRIPS.fields if f.name != "trip_sk"]
    values = [
        tuple(datetime(2024, 12, 5) if f.name == "pickup_datetime" else known.get(f.name, lambda r: None)(r) for f in fields)
        for r in rows
    ]
    return spark.createDataFrame(values, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_replayed_upsert_leaves_no_copy_of_a_moved_trip(spark, lake, monkeypatch, writes):
    first = flows.upsert_fact(lake, facts(spark, [("a", 11), ("b", 11), ("c", 12), ("e", 10)]))
    assert first == {(2024, 10): 1, (2024, 11): 2, (2024, 12): 1}
    keys = {r["trip_id"]: r["trip_sk"] for r in lake.read("gold.fact_trips").collect()}
    moved, done = facts(spark, [("a", 12), ("d", 12), ("e", 12)]), []

    def stopping(write):
        def stop(self, *args):
            if len(done) == writes:
                raise InterruptedError
            done.append(args)
            return write(self, *args)

        return stop

    # the upsert publishes the rows and then empties October, which lost its only trip
    monkeypatch.setattr(Lake, "publish", stopping(Lake.publish))
    monkeypatch.setattr(Lake, "empty_partition", stopping(Lake.empty_partition))
    if writes < 2:
        with pytest.raises(InterruptedError):
            flows.upsert_fact(lake, moved)
    else:
        assert flows.upsert_fact(lake, moved) == {(2024, 10): 0, (2024, 11): 0, (2024, 12): 1} and len(done) == 2
    monkeypatch.undo()
    flows.upsert_fact(lake, moved)
    found = sorted((r["trip_id"], r["month"]) for r in lake.read("gold.fact_trips").collect())
    assert found == [("a", 12), ("b", 11), ("c", 12), ("d", 12), ("e", 12)]
    after = {r["trip_id"]: r["trip_sk"] for r in lake.read("gold.fact_trips").collect()}
    assert keys.items() <= after.items() and len(set(after.values())) == 5


def test_a_replayed_batch_leaves_nothing_of_the_stopped_run(spark, lake):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lake.read_schema("silver.green_trip").fields)
    names = [f.name for f in lake.read_schema("silver.green_trip").fields]

    def trips(*rows: tuple[str, int, int]):
        known = [{"deterministic_hash_key": k, "year": 2024, "month": m, "batch_id": b} for k, m, b in rows]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in known], fields)

    lake.write_batches("silver.green_trip", trips(("a", 1, 1), ("b", 1, 2), ("c", 2, 2)), [1, 2])
    lake.write_batches("silver.green_trip", trips(("b", 1, 2)), [2])
    found = lake.read("silver.green_trip").select("deterministic_hash_key", "month", "batch_id").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 1), ("b", 1, 2)]


def test_merges_do_not_shuffle_stored_rows(spark, lake):
    flows.upsert_fact(lake, facts(spark, [("a", 11), ("b", 12)]))
    new = facts(spark, [("b", 12), ("c", 12)]).hint("merge")
    stored = Lake(spark, lake.root).merge_target("gold.fact_trips").select("trip_id", "trip_sk")
    for kind in ("left", "left_anti"):
        plan = new.join(stored, "trip_id", kind)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_a_month_lands_again_only_when_its_records_changed(spark, tmp_path):
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.TRIP_SOURCE.fields)
    blank = [None] * (len(S.TRIP_SOURCE.fields) - 1)
    trips = spark.createDataFrame([(v, *blank, 2024, 12) for v in (1, 2, 2)], f"{fields}, year int, month int")
    control = spark.createDataFrame([("2024", "12", True)], S.CONTROL)
    folder, seen = str(tmp_path / "trips"), []
    for source in (trips.where("VendorID = 2"), trips, trips):
        report = land_trip_months(spark, control, source, folder).report.first()
        files = {p.name for p in (tmp_path / "trips").rglob("part-*")}
        seen.append((report["records"], spark.read.parquet(folder).count(), files))
    assert [s[:2] for s in seen] == [(2, 2), (3, 3), (3, 3)]
    assert not seen[0][2] & seen[1][2] and seen[1][2] == seen[2][2]
