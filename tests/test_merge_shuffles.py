"""Merges of trips must not move what lies dealt by key already, and must keep every row."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tripstar.plans import flows
from tripstar.plans.jobs import all_months, full_refresh_lake, new_lake
from tripstar.plans.lake import BUCKET_BYTES, buckets_for
from tripstar.plans.star_build import read_tables
from tripstar.session import dealt_checkpoint

from tests.conftest import tables_dir


def shuffles(df) -> int:
    """Exchanges of a plan that deal rows over the cluster by their key."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_fact_merge_reads_silver_where_it_lies(spark):
    lake = full_refresh_lake(spark, tables_dir("sf0.001"))
    source = flows.fact_source_rows(lake, 0, lake.last_done("silver.green_trip"))
    assert shuffles(source) == 0
    fact = lake.merge_target("gold.fact_trips")
    kept = dealt_checkpoint(fact.select("trip_id"), "trip_id", lake.buckets)
    assert shuffles(source.hint("merge").join(kept, on="trip_id")) == 0
    assert source.join(kept, on="trip_id").count() == fact.count() == source.count() > 0


def test_buckets_grow_with_the_trips(spark, tmp_path):
    (tmp_path / "trips").mkdir()
    with open(tmp_path / "trips" / "part", "wb") as f:
        os.truncate(f.fileno(), 20 * BUCKET_BYTES + 1)  # a sparse file
    assert buckets_for(spark, str(tmp_path / "trips")) == 21
    assert buckets_for(spark, tables_dir("sf0.001")) == 8


def test_replayed_batch_loses_months_that_it_no_longer_has(spark):
    lake = full_refresh_lake(spark, tables_dir("sf0.001"))
    silver = lake.read("silver.green_trip")
    one = silver.select("year", "month").first()
    less = silver.where((F.col("year") != one["year"]) | (F.col("month") != one["month"]))
    less = spark.createDataFrame(less.toArrow().to_pylist(), silver.schema)
    lake.write_batches("silver.green_trip", less, lake.batches("silver.green_trip"))
    assert lake.read("silver.green_trip").count() == less.count() > 0


def test_source_records_are_not_sorted_to_be_written_by_month(spark, monkeypatch):
    open_files, write = {}, DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        open_files[path.split("/")[-2]] = int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    trips = read_tables(spark, tables_dir("sf0.001")).trips
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    lake = new_lake(spark, "unsorted", tables_dir("sf0.001"))
    flows.land_months(lake, trips, all_months(trips))
    flows.load_bronze_trips(lake)
    months = trips.select("year", "month").distinct().count()
    assert open_files["landing"] >= months and open_files["green_trip"] >= months
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert lake.read("bronze.green_trip").count() == trips.count()


def test_a_bucket_takes_few_enough_trips_to_sort_them_in_memory(spark, tmp_path):
    with open(tmp_path / "trips", "wb") as f:
        os.truncate(f.fileno(), 1 << 30)  # a sparse file, as large as 40 million trips
    assert buckets_for(spark, str(tmp_path)) >= 32


def test_a_bucket_leaves_room_for_cached_trips(spark, tmp_path):
    with open(tmp_path / "trips", "wb") as f:
        os.truncate(f.fileno(), 1 << 30)  # a sparse file, as large as 40 million trips
    assert buckets_for(spark, str(tmp_path)) >= 64
