"""Operator behaviour on small rows built here, including odd ones."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas as S
from tripstar.functions.lookups import normalize_zone
from tripstar.functions.money import exact_sum
from tripstar.functions.time import in_months
from tripstar.functions.trips import add_content_key, add_measures, cast_trips, keep_valid
from tripstar.operators.changes import row_changes
from tripstar.operators.dedup import dedup_by_key, one_trip_per_key
from tripstar.operators.keys import assign_surrogate_keys, extend_key_map, number_in_blocks
from tripstar.operators.merge import insert_only, upsert, upsert_whole
from tripstar.operators.quantiles import (
    approx_quantiles,
    chained_fence_filter,
    exact_quantiles,
    fence_filter,
    guess_quartiles,
    rank_of,
)
from tripstar.operators.star import fact_rows, resolve_keys

BASE = dict(
    VendorID=2,
    lpep_pickup_datetime=datetime(2024, 1, 15, 8, 0, 0),
    lpep_dropoff_datetime=datetime(2024, 1, 15, 8, 15, 0),
    store_and_fwd_flag="N",
    RatecodeID=1,
    PULocationID=74,
    DOLocationID=75,
    passenger_count=1,
    trip_distance=2.5,
    fare_amount=14.2,
    extra=1.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    ehail_fee=None,
    improvement_surcharge=0.3,
    total_amount=18.7,
    payment_type=1,
    trip_type=1,
    congestion_surcharge=0.0,
    year=2024,
    month=1,
)
BASE_KEY = "10b8f16eed70d6200188d1190212f3045034ac6fb10b90bbf8d0716105960bbb"
RAW = T.StructType(S.TRIP_SOURCE.fields + S.LANDING_PARTITIONS.fields)


def raw(spark, *changes: dict):
    rows = [{**BASE, **c} for c in changes]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW.fields) for r in rows], RAW)


def measured(spark, *changes):
    return add_measures(keep_valid(add_content_key(cast_trips(raw(spark, *changes)))))


def test_content_key_of_the_base_row(spark):
    key = add_content_key(cast_trips(raw(spark, {}))).first()["deterministic_hash_key"]
    assert key == BASE_KEY


def test_key_ignores_unhashed_columns(spark):
    df = add_content_key(cast_trips(raw(spark, {}, {"VendorID": 1, "tip_amount": 9.0, "month": 2})))
    assert {r["deterministic_hash_key"] for r in df.collect()} == {BASE_KEY}


def test_key_does_not_depend_on_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        key = add_content_key(cast_trips(raw(spark, {}))).first()["deterministic_hash_key"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert key == BASE_KEY


def test_base_row_measures(spark):
    r = measured(spark, {}).first()
    assert (r.trip_distance, r.trip_duration, r.average_speed, r.extra_charge) == (
        4.02,
        15.0,
        16.08,
        4.5,
    )


@pytest.mark.parametrize(
    "change,expected",
    [
        ({"total_amount": 10.0}, (4.02, 15.0, 16.08, -4.2)),
        ({"trip_distance": 0.003}, (0.0, 15.0, 0.0, 4.5)),
        (
            {
                "trip_distance": 0.01,
                "lpep_dropoff_datetime": datetime(2024, 1, 15, 8, 0, 1),
            },
            (0.02, 0.02, 60.0, 4.5),
        ),
        (
            {
                "lpep_pickup_datetime": datetime(2024, 1, 15, 8, 0, 0, 100000),
                "lpep_dropoff_datetime": datetime(2024, 1, 15, 8, 0, 0, 900000),
            },
            (4.02, 0.0, None, 4.5),
        ),
    ],
)
def test_measure_examples(spark, change, expected):
    r = measured(spark, change).first()
    assert (r.trip_distance, r.trip_duration, r.average_speed, r.extra_charge) == expected


def test_duration_is_wall_clock_across_a_clock_change(spark):
    change = {
        "lpep_pickup_datetime": datetime(2024, 3, 10, 1, 50),
        "lpep_dropoff_datetime": datetime(2024, 3, 10, 3, 10),
    }
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert measured(spark, change).first()["trip_duration"] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "change",
    [
        {"lpep_pickup_datetime": None},
        {"lpep_dropoff_datetime": None},
        {"PULocationID": None},
        {"DOLocationID": None},
        {"payment_type": None},
        {"trip_type": None},
        {"passenger_count": None},
        {"passenger_count": 0},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0},
        {"fare_amount": 0.0},
        {"total_amount": -18.7},
        {"lpep_dropoff_datetime": datetime(2024, 1, 15, 8, 0, 0)},
        {"lpep_dropoff_datetime": datetime(2024, 1, 15, 7, 0, 0)},
    ],
)
def test_invalid_rows_are_dropped(spark, change):
    assert measured(spark, change).count() == 0


def test_unknown_codes_and_repeats_pass(spark):
    df = measured(spark, {"PULocationID": 999, "payment_type": 7}, {}, {})
    assert df.count() == 3


def test_folder_month_is_kept(spark):
    assert measured(spark, {"month": 2}).first()["month"] == 2


def test_out_of_range_code_becomes_null(spark):
    df = cast_trips(raw(spark, {"payment_type": 2**40}))
    assert df.first()["payment_id"] is None


# -- quantiles and fences ---------------------------------------------------------


def xs(spark, values, name="x"):
    vals = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in vals], f"{name} double")


def kept(spark, values):
    out, _ = fence_filter(xs(spark, values), "x")
    return sorted(r.x for r in out.collect())


def test_fences_keep_both_ends(spark):
    assert kept(spark, [1, 2, 3, 4, 5, 6, 7, 12]) == [1, 2, 3, 4, 5, 6, 7, 12]


def test_fences_drop_just_outside(spark):
    assert len(kept(spark, [1, 2, 3, 4, 5, 6, 7, 12.01])) == 7


def test_zero_iqr_drops_the_odd_value(spark):
    assert kept(spark, [5, 5, 5, 5, 5, 5, 5, 6]) == [5] * 7


def test_empty_input_gives_empty_output(spark):
    out, rows = fence_filter(xs(spark, []), "x")
    assert out.count() == 0 and rows == []


def test_nulls_are_ignored_and_dropped(spark):
    assert kept(spark, [None, 1, 2, 3, 4, 5, 6, 7, 12]) == [1, 2, 3, 4, 5, 6, 7, 12]


def test_chained_fences_use_previous_survivors(spark):
    df = spark.createDataFrame(
        [(float(a), float(b)) for a, b in zip([1, 2, 3, 4, 5, 6, 100, 200], [10, 11, 12, 13, 14, 30, 40, 50])],
        "x double, y double",
    )
    out, _ = chained_fence_filter(df, ["x", "y"])
    assert out.count() == 5
    independent, _ = fence_filter(df, "y")
    both = fence_filter(df, "x")[0].join(independent, ["x", "y"])
    assert both.count() == 6


def brute(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[rank_of(p, len(vals)) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    groups = []
    for g in range(4):
        n = rng.choice([1, 2, 7, 300, 5000])
        vals = [round(rng.lognormvariate(1, 2), rng.choice([0, 2, 6])) for _ in range(n)]
        vals += [None] * rng.randint(0, 3) + [vals[0]] * rng.randint(0, 40)
        vals += [-v for v in vals[: rng.randint(0, 5)] if v is not None]
        groups += [(g, v) for v in vals]
    df = spark.createDataFrame(groups, "g int, x double")
    q = exact_quantiles(df, "x", (0.25, 0.5, 0.75), ("g",))
    for g in range(4):
        vals = [v for gg, v in groups if gg == g]
        assert q.values[(g,)] == [brute(vals, p) for p in (0.25, 0.5, 0.75)]
        assert q.n[(g,)] == sum(v is not None for v in vals)


def test_exact_quantiles_with_infinities_and_nan(spark):
    vals = [float("-inf"), 1.0, 2.0, 3.0, float("inf"), float("nan"), float("nan"), 0.0]
    q = exact_quantiles(xs(spark, vals), "x", (0.1, 0.25, 0.5, 0.75, 1.0))
    got = q.values[()]
    assert got[0] == float("-inf") and got[1] == 0.0 and got[2] == 2.0
    assert got[3] == float("inf") and math.isnan(got[4])


def test_exact_quantiles_of_a_wide_range(spark):
    vals = [1e-300, 5e-324, 1.0, 1e300, -1e300, 2.0, 2.0000000000000004, 3.0]
    q = exact_quantiles(xs(spark, vals), "x", (0.25, 0.5, 0.75))
    assert q.values[()] == [brute(vals, p) for p in (0.25, 0.5, 0.75)]


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(7)
    vals = [round(rng.expovariate(0.2), 2) for _ in range(20000)]
    q = approx_quantiles(xs(spark, vals), "x", (0.25, 0.75), relative_error=0.01)
    ordered = sorted(vals)
    n = len(vals)
    for p, got in zip((0.25, 0.75), q.values[()]):
        lo = sum(v < got for v in ordered) + 1
        hi = sum(v <= got for v in ordered)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


# -- lookups ------------------------------------------------------------------------


@pytest.mark.parametrize(
    "name,zone1,zone2",
    [
        ("  Harbor  ", "Harbor", None),
        ("East/West", "East", "West"),
        ("One/Two/Three", "One", "Two"),
        ("East / West", "East ", " West"),
        ("N/A", "N", "A"),
        ("East/", "East", ""),
        (None, None, None),
        ("Tab\t", "Tab\t", None),
    ],
)
def test_zone_split(spark, name, zone1, zone2):
    schema = T.StructType(S.ZONE_SOURCE.fields + [T.StructField("file_name", T.StringType())])
    df = spark.createDataFrame([(" 7 ", "B", name, "Core Zone", "f.csv")], schema)
    r = normalize_zone(df).first()
    assert (r.zone_id, r.zone1, r.zone2) == (7, zone1, zone2)


def test_bad_zone_code_becomes_null(spark):
    df = spark.createDataFrame([("x", "B", "Z", "S", "f")], "LocationID string, Borough string, "
                               "Zone string, service_zone string, file_name string")
    assert normalize_zone(df).first()["zone_id"] is None


# -- merges and keys -------------------------------------------------------------------


def target(spark):
    return spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk long, key int, value string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_insert_only_never_updates_and_keeps_repeats(spark):
    t = target(spark).drop("sk")
    s = spark.createDataFrame([(20, "x"), (30, "c"), (30, "c"), (None, "n")], "key int, value string")
    out = rows(insert_only(t, s, "key"))
    assert out == sorted([(10, "a"), (20, "b"), (30, "c"), (30, "c"), (None, "n")], key=str)
    again = insert_only(insert_only(t, s, "key"), s.where("key is not null"), "key")
    assert again.where("key is not null").count() == 4


def test_upsert_updates_inserts_and_keeps_keys(spark):
    s = spark.createDataFrame([(20, "x"), (30, "c")], "key int, value string")
    assert rows(upsert(target(spark), s, "key", "sk", ["value"])) == [
        (1, 10, "a"),
        (2, 20, "x"),
        (3, 30, "c"),
    ]


def test_upsert_null_overwrites(spark):
    s = spark.createDataFrame([(20, None)], "key int, value string")
    assert rows(upsert(target(spark), s, "key", "sk", ["value"])) == [(1, 10, "a"), (2, 20, None)]


def test_upsert_twice_and_empty_source_change_nothing(spark):
    s = spark.createDataFrame([(20, "x"), (30, "c")], "key int, value string")
    once = upsert(target(spark), s, "key", "sk", ["value"])
    assert rows(upsert(once, s, "key", "sk", ["value"])) == rows(once)
    empty = spark.createDataFrame([], "key int, value string")
    assert rows(upsert(target(spark), empty, "key", "sk", ["value"])) == rows(target(spark))


def test_newest_batch_wins_before_upsert(spark):
    s = spark.createDataFrame([(30, "c", 1), (30, "d", 2)], "key int, value string, batch_id long")
    one = dedup_by_key(s, "key", order=["value"], newest_first="batch_id").drop("batch_id")
    assert rows(upsert(target(spark), one, "key", "sk", ["value"]))[-1] == (3, 30, "d")


def test_whole_row_upsert_moves_partition(spark):
    t = spark.createDataFrame([(1, "a", 11), (2, "b", 11)], "sk long, trip_id string, month int")
    s = spark.createDataFrame([("a", 12), ("c", 12)], "trip_id string, month int")
    out = rows(upsert_whole(t, s, "trip_id", "sk"))
    assert out == [(1, "a", 12), (2, "b", 11), (3, "c", 12)]


def test_surrogate_keys_unique_dense_and_partition_free(spark):
    keys = spark.createDataFrame([(f"k{i:05d}",) for i in range(3000)], "k string")
    a = {r.k: r.sk for r in assign_surrogate_keys(keys.repartition(7), "k", "sk", 100).collect()}
    b = {r.k: r.sk for r in assign_surrogate_keys(keys.repartition(3), "k", "sk", 100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 3101))


def test_key_map_extension_keeps_old_keys(spark):
    known = spark.createDataFrame([("a", 5), ("b", 9)], "k string, sk long")
    new = spark.createDataFrame([("b",), ("c",), ("c",), (None,)], "k string")
    ext = {r.k: r.sk for r in extend_key_map(known, new, "k", "sk").collect()}
    assert ext == {"c": 10}


def test_dedup_picks_deterministic_winner(spark):
    df = spark.createDataFrame(
        [("k", 2024, 3, "x"), ("k", 2024, 2, "y"), ("j", 2023, 1, "z")],
        "key string, year int, month int, v string",
    )
    out = rows(dedup_by_key(df.repartition(3), "key", order=("year", "month")))
    assert out == [("j", 2023, 1, "z"), ("k", 2024, 2, "y")]


# -- properties -------------------------------------------------------------------------


def test_star_join_keeps_every_trip_once(spark):
    trips = measured(spark, {}, {"PULocationID": 999}, {"payment_type": 7}, {"trip_type": 2})
    zones = spark.createDataFrame(
        [(1, 74, "A", "Core", "x", None), (2, 75, "B", "Core", "y", None)],
        "zone_sk long, zone_id int, borough string, service_zone string, zone1 string, "
        "zone2 string",
    )
    pay = spark.createDataFrame([(1, 1, "Card")], "payment_type_sk long, payment_type_id int, "
                                "payment_type string")
    typ = spark.createDataFrame([(1, 1, "Street")], "trip_type_sk long, trip_type_id int, "
                                "trip_type string")
    fact = fact_rows(resolve_keys(trips, zones, pay, typ))
    assert fact.count() == trips.count() == 4
    unmatched = fact.where("pickup_zone_sk IS NULL OR payment_type_sk IS NULL "
                           "OR trip_type_sk IS NULL").count()
    assert unmatched == 3


def test_exact_fences_do_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    rows = [(float(round(rng.lognormvariate(1, 1), 2)), float(round(rng.gauss(10, 4), 2)))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "x double, y double")
    a, _ = chained_fence_filter(df.repartition(1), ["x", "y"])
    b, _ = chained_fence_filter(df.repartition(13), ["x", "y"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_joint_histogram_finds_the_quartiles_of_every_pass(spark):
    rng = random.Random(12)
    rows = [tuple(round(rng.lognormvariate(m, 1), 2) for m in (1, 2, 3)) for _ in range(4000)]
    odd = [(None, 1.0, 2.0), (1.0, None, 2.0), (0.0, -5.0, 1e300), (float("inf"), 1.0, 1.0), (2.0, float("nan"), 1.0)]
    columns = ["x", "y", "z"]
    for data in (rows, rows + odd):
        df = spark.createDataFrame(data, "x double, y double, z double")
        found, passes = chained_fence_filter(df, columns)
        left = data
        for i, (report, guess) in enumerate(zip(passes, guess_quartiles(df, columns))):
            order = lambda v: (v != v, v)  # NaN comes last
            values = sorted((r[i] for r in left if r[i] is not None), key=order)
            q1, q3 = (values[rank_of(p, len(values)) - 1] for p in (0.25, 0.75))
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            assert report.fences == [(len(values), q1, q3, low, high)]
            assert all(a <= q <= b for q, (a, b) in zip((q1, q3), guess))
            left = [r for r in left if r[i] is not None and low <= r[i] <= high]
        assert sorted(map(tuple, found.collect())) == sorted(left)


def test_bad_guesses_give_the_same_quartiles(spark):
    df = xs(spark, [round(random.Random(i).gauss(0, 50), 3) for i in range(2000)])
    right = exact_quantiles(df, "x").values
    for guesses in ([(1e6, 2e6)], [(-1e-9, 1e-9), (-3.0, 7.0)], [(-1e9, 1e9), (5.0, 6.0)]):
        assert exact_quantiles(df, "x", guesses=guesses).values == right


def test_dedup_of_a_hot_key_is_partition_free(spark):
    rng = random.Random(5)
    hot = [("hot", 2023 + rng.randint(0, 1), rng.randint(1, 12), rng.random()) for _ in range(1000)]
    cold = [(f"k{i}", 2024, 1 + i % 12, rng.random()) for i in range(2000)]
    df = spark.createDataFrame(hot + cold, "key string, year int, month int, v double")
    a = rows(dedup_by_key(df.repartition(1), "key", order=("year", "month")))
    b = rows(dedup_by_key(df.repartition(16), "key", order=("year", "month")))
    assert a == b and len(a) == 2001
    winner = [r for r in a if r[0] == "hot"][0]
    assert winner[1:3] == min((y, m) for _, y, m, _ in hot)


def test_one_trip_per_key_equals_the_general_dedup_without_a_sort(spark):
    rng = random.Random(8)
    keys = [rng.choice(["hot", f"k{i % 400}"]) for i in range(3000)]
    value = {k: None if i % 7 == 0 else i / 3 for i, k in enumerate(sorted(set(keys)))}
    trips = [(k, value[k], 2022 + rng.randint(0, 2), rng.randint(1, 12), rng.randint(1, 3_000_000)) for k in keys]
    df = spark.createDataFrame(trips, "key string, distance double, year int, month int, batch_id long")
    assert rows(one_trip_per_key(df, "key")) == rows(dedup_by_key(df, "key", ("year", "month"), "batch_id"))
    df = df.drop("batch_id")
    found = one_trip_per_key(df.repartition(5), "key")
    assert rows(found) == rows(dedup_by_key(df, "key", ("year", "month")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_keys_in_blocks_are_new_and_the_same_again(spark):
    rows = [(f"k{i}", 5 if i == 3 else None) for i in range(300)]
    given = [spark.createDataFrame(rows, "k string, sk long").repartition(n) for n in (1, 7)]
    first, again = ({r["k"]: r["sk"] for r in number_in_blocks(df, "k", "sk", 900, 4).collect()} for df in given)
    assert first == again and len(set(first.values())) == 300
    assert first.pop("k3") == 5 and min(first.values()) > 900


def test_month_ranges_cover_exactly_their_months(spark):
    stamps = ["2023-12-31 23:59:59.999999", "2024-01-01", "2024-02-29 12:00:00", "2024-03-01", "2024-05-31 23:59:59", "9999-12-31"]
    df = spark.createDataFrame([(datetime.fromisoformat(s),) for s in stamps], "t timestamp_ntz").select(F.col("t").cast("timestamp").alias("t"))
    inside = df.where(in_months(F.col("t"), [202405, 202402, 202401])).select(F.date_format("t", "yyyyMM")).collect()
    assert sorted(r[0] for r in inside) == ["202401", "202402", "202405"]
    assert df.where(in_months(F.col("t"), [])).isEmpty() and df.where(in_months(F.col("t"), [999912])).count() == 1


def test_row_changes_turn_one_version_into_the_other(spark):
    fields = "k int, sk long, a string, b string"
    old = [(1, 10, "x", None), (2, 20, "x", "y"), (3, 30, None, None), (4, 40, "x ", "y")]
    new = [(1, 10, "x", None), (2, 20, "x", None), (4, 40, "x", "y"), (5, 50, None, None)]
    frames = [spark.createDataFrame(v, fields) for v in (old, new)]
    changes = {(r["k"], r["change_type"]): tuple(r[c] for c in ("k", "sk", "a", "b")) for r in row_changes(*frames, "k", ["a", "b"]).collect()}
    before, after = "update_preimage", "update_postimage"
    assert changes == {(2, before): old[1], (2, after): new[1], (3, "delete"): old[2], (4, before): old[3], (4, after): new[2], (5, "insert"): new[3]}
    assert row_changes(frames[0], frames[0], "k", ["a", "b"]).isEmpty()


def test_amounts_without_exact_cents_are_left_out_of_sums(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (1e17,), (float("inf"),), (float("nan"),), (1e30,), (None,)], "v double")
    assert df.select(exact_sum("v")).head()[0] == 1e17 + 0.3
