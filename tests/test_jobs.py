"""Jobs over whole tables whose results follow from the tables by simple rules."""

from __future__ import annotations

import pytest

from tests.conftest import tables_dir
from tripstar.operators.quantiles import rank_of
from tripstar.plans import jobs
from tripstar.plans.star_build import FENCED_MEASURES, measured, read_tables


@pytest.fixture(scope="module")
def small() -> str:
    return tables_dir("sf0.001")


def test_typed_trips_keep_every_record(spark, small):
    raw = spark.read.parquet(f"{small}/taxi_trips.parquet")
    typed = jobs.trips_cast(spark, small)
    assert typed.count() == raw.count()
    kinds = dict(typed.dtypes)
    assert kinds["pickup_datetime"] == kinds["dropoff_datetime"] == "timestamp" and kinds["trip_distance"] == "double"


def test_approximate_quartiles_lie_within_one_percent_of_their_rank(spark, small):
    trips = measured(read_tables(spark, small).trips).select(*FENCED_MEASURES).toPandas()
    rows = {r["attribute"]: r for r in jobs.quartiles_approx(spark, small).collect()}
    assert set(rows) == set(FENCED_MEASURES)
    for name, row in rows.items():
        values = trips[name].dropna()
        for p, found in ((0.25, row["q1"]), (0.75, row["q3"])):
            rank, off = rank_of(p, len(values)), 0.01 * len(values)
            assert (values < found).sum() - off <= rank <= (values <= found).sum() + off


def test_every_trip_keeps_its_codes_and_known_codes_get_keys(spark, small):
    zones = {r[0] for r in jobs.zone_normalize_split(spark, small).select("zone_id").collect()}
    found = jobs.resolve_dimension_keys(spark, small).collect()
    assert len({r["trip_id"] for r in found}) == len(found) > 0
    for role in ("pickup", "dropoff"):
        assert all((r[f"{role}_zone_sk"] is not None) == (r[f"{role}_zone_id"] in zones) for r in found)
