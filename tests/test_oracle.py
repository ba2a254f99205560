"""Each job's rows equal those of its DuckDB statement, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, tables_dir
from tripstar.plans import jobs
from tripstar.plans import oracle_sql as sql

PAIRS = [
    ("trips_hash_key", sql.TRIPS_HASH_KEY),
    ("trips_valid", sql.VALID_TRIPS),
    ("trip_measures", sql.TRIP_MEASURES),
    ("trip_rejects_by_rule", sql.REJECTS_BY_RULE),
    ("quartiles_exact", sql.QUARTILES_EXACT),
    ("iqr_filter", sql.DISTANCE_FENCE),
    ("iqr_filter_chained", sql.CHAINED_FENCES),
    ("dedup_trip_keys", sql.DEDUP_BY_KEY),
    ("payment_fare_revenue", sql.PAYMENT_FARE_REVENUE),
    ("flagship_fare_revenue", sql.PAYMENT_FARE_REVENUE),
    ("payment_preference", sql.PAYMENT_PREFERENCE),
    ("borough_revenue", sql.BOROUGH_REVENUE),
    ("borough_revenue_dropoff", sql.BOROUGH_REVENUE_DROPOFF),
    ("monthly_avg_distance", sql.MONTHLY_AVG_DISTANCE),
    ("monthly_trip_summary", sql.MONTHLY_TRIP_SUMMARY),
    ("monthly_payment_mix", sql.MONTHLY_PAYMENT_MIX),
    ("pickup_zone_trip_counts", sql.PICKUP_ZONE_TRIP_COUNTS),
    ("zone_pair_revenue", sql.ZONE_PAIR_REVENUE),
    ("unmatched_dimension_codes", sql.UNMATCHED_DIMENSION_CODES),
    ("duplicate_trip_keys", sql.DUPLICATE_TRIP_KEYS),
    ("late_partition_trips", sql.LATE_PARTITION_TRIPS),
    ("landed_file_summary", sql.LANDED_FILE_SUMMARY),
    ("pending_months", sql.PENDING_MONTHS),
    ("mark_months_landed", sql.MARK_MONTHS_LANDED),
    ("payment_normalize", sql.PAYMENT_NORMALIZE),
    ("trip_type_normalize", sql.TRIP_TYPE_NORMALIZE),
    ("zone_normalize_split", sql.ZONE_NORMALIZE_SPLIT),
    ("hourly_demand", sql.HOURLY_DEMAND),
    ("borough_flows", sql.BOROUGH_FLOWS),
    ("quality_funnel", sql.QUALITY_FUNNEL),
    ("batch_fences", sql.BATCH_FENCES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, job, statement):
    path = tables_dir(folder)
    assert_same_rows(getattr(jobs, job)(spark, path), statement, path)
