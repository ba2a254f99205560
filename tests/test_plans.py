"""Physical plan properties: pruning, pushdown, broadcast dimensions, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripstar.functions.trips import add_content_key, cast_trips, keep_valid
from tripstar.plans import jobs
from tripstar.plans.lake import Lake
from tripstar.plans.star_build import fenced, measured, read_tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trip_scan_reads_only_needed_columns(spark):
    t = read_tables(spark, tables_dir("sf0.01"))
    p = plan(keep_valid(add_content_key(cast_trips(t.trips))).select("deterministic_hash_key"))
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("VendorID", "tip_amount", "store_and_fwd_flag", "file_name"):
        assert unused not in read_schema
    assert "trip_distance" in read_schema


def test_reports_broadcast_dimensions_and_use_no_python(spark):
    p = plan(jobs.borough_revenue(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_change_read_prunes_to_new_batches(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-", dir=os.environ.get("TMPDIR", "/tmp")))
    lake.declare()
    rows = t.trips.limit(50).select(
        *[c for c in t.trips.columns if c != "file_name"],
        F.lit("f").alias("file_name"),
        F.current_timestamp().alias("created_on"),
        F.lit(3).cast("long").alias("batch_id"),
    )
    lake.write_batches("bronze.green_trip", rows)
    p = plan(lake.read("bronze.green_trip").where(F.col("batch_id") > 2))
    assert "PartitionFilters: [isnotnull(batch_id" in p and "(batch_id" in p


def test_chained_fences_become_literal_filters_over_one_scan(spark):
    t = read_tables(spark, tables_dir("sf0.001"))
    p = plan(fenced(measured(t.trips)))
    assert "Join" not in p and "Exchange" not in p
    assert "trip_distance" in p and "average_speed" in p
