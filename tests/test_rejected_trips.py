"""Every trip record is either kept by the fences or rejected with its reasons."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import tables_dir
from tripstar.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_record_vanishes_unexplained(spark, folder):
    path = tables_dir(folder)
    rejected = jobs.rejected_trips(spark, path).collect()
    kept = jobs.iqr_filter_chained(spark, path)
    assert len(rejected) + kept.count() == spark.read.parquet(f"{path}/taxi_trips.parquet").count()
    rules = {r["rule"]: (r["violations"], r["only_rule"]) for r in jobs.trip_rejects_by_rule(spark, path).collect()}
    broken = Counter(name for r in rejected for name in r["reasons"])
    alone = Counter(r["reasons"][0] for r in rejected if len(r["reasons"]) == 1)
    assert {name: (broken[name], alone[name]) for name in rules} == rules
    fences = {"distance_fence", "duration_fence", "speed_fence"}
    assert set(broken) <= set(rules) | fences
    assert all(r["reasons"] == sorted(set(r["reasons"])) and (len(r["reasons"]) == 1 or not fences & set(r["reasons"])) for r in rejected)
    # equal keys hold equal measures, so no rejected key may also be kept
    keys = {r["deterministic_hash_key"] for r in kept.select("deterministic_hash_key").collect()}
    assert not keys & {r["deterministic_hash_key"] for r in rejected}
