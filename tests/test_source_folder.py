"""Refreshes from a folder of monthly files and CSVs, with files that arrive late."""

from __future__ import annotations

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from tripstar.plans import flows
from tripstar.plans.lake import TABLES, Lake
from tripstar.session import work_dir


def month_file(folder, year: int, month: int, codes: list[int], number: type = int, **extra) -> None:
    """A made-up source file with one valid trip for each payment code."""
    start = [datetime(year, month, 5, 10, i) for i in range(len(codes))]
    same = {"VendorID": 2, "PULocationID": 1, "DOLocationID": 2, "trip_distance": 2.0, "fare_amount": 10.0, "total_amount": 12.0}
    columns = {name: [value] * len(codes) for name, value in {**same, **extra}.items()}
    columns |= {"lpep_pickup_datetime": start, "lpep_dropoff_datetime": [t + timedelta(minutes=10) for t in start]}
    columns |= {"payment_type": [number(c) for c in codes], "passenger_count": [number(1)] * len(codes)}
    columns |= {"trip_type": [number(1)] * len(codes)}
    pq.write_table(pa.table(columns), folder / f"green_tripdata_{year}-{month:02d}.parquet")


def test_late_lookups_lose_no_month_and_repaired_facts_get_their_keys(spark, tmp_path):
    month_file(tmp_path, 2023, 12, [1, 2], float)
    month_file(tmp_path, 2024, 1, [2, 9], int, unknown_fee=1.5)
    month_file(tmp_path, 2024, 2, [1])
    (tmp_path / "trip_zone.csv").write_text("LocationID,Borough,Zone,service_zone\n1,North,A/B,Core\n2,South,C,Core\n")
    (tmp_path / "trip_payment.csv").write_text("payment_type,payment_type_code\nCard,1\n")
    months = [("2023", "12", True), ("2024", "01", True), ("2024", "02", False), ("2024", "03", True)]
    control = spark.createDataFrame(months, "year string, month string, enabled boolean")
    lake = Lake(spark, work_dir(spark, "folder"))

    def refresh(control=None) -> list[str]:
        sources = flows.folder_sources(lake, str(tmp_path), control)
        return flows.refresh(lake, sources, relative_error=0.0).missing_lookups

    assert refresh(control) == ["type"]
    assert all(lake.read(name).isEmpty() for name in TABLES)
    assert [r["month"] for r in flows.control_table(lake).where("enabled").collect()] == ["03"]

    (tmp_path / "trip_type.csv").write_text("trip_type,description\n1,Street\n")
    assert refresh() == []
    facts = lake.read("gold.fact_trips").orderBy("pickup_datetime").collect()
    assert [(f["year"], f["month"]) for f in facts] == [(2023, 12)] * 2 + [(2024, 1)] * 2
    assert [f["payment_type_sk"] is None for f in facts] == [False, True, True, True]
    assert all(f["pickup_zone_sk"] and f["trip_type_sk"] and f["passenger_count"] == 1 for f in facts)

    (tmp_path / "trip_payment_2.csv").write_text("payment_type_code,payment_type\n2,Cash\n")
    assert refresh() == []
    repaired = flows.repair_fact_keys(lake).collect()
    assert {(r["trip_id"], r["role"], r["code"], r["label"]) for r in repaired} == {
        (f["trip_id"], "payment", 2, "Cash") for f in facts[1:3]
    }
    key = repaired[0]["member_sk"]
    expected = [f.asDict() | {"payment_type_sk": f["payment_type_sk"] or (key if i in (1, 2) else None)} for i, f in enumerate(facts)]
    assert [r.asDict() for r in lake.read("gold.fact_trips").orderBy("pickup_datetime").collect()] == expected
    assert flows.repair_fact_keys(lake).isEmpty()
