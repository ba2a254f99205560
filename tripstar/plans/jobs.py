"""Jobs over a folder of source tables, each returning one result DataFrame.

Every job takes ``(spark, tables_dir)``: the folder holding ``taxi_trips``,
``taxi_zones``, ``payment_types``, ``trip_types`` and ``fetch_control`` as
Parquet.  Jobs that write (landing, lake refreshes) do so in a new folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.lookups import normalize_payment, normalize_trip_type, normalize_zone
from tripstar.functions.trips import add_content_key, add_measures, cast_trips, keep_valid, measured_trips
from tripstar.operators import diagnostics, reports
from tripstar.operators.checks import star_checks
from tripstar.operators.dedup import one_trip_per_key
from tripstar.operators.quantiles import (
    QUARTILES,
    chained_fence_filter,
    fence_filter,
    fence_rows,
    quantiles,
)
from tripstar.plans import flows, restate
from tripstar.plans.lake import TABLES, Lake, buckets_for, instant, now_micros
from tripstar.plans.star_build import (
    FENCED_MEASURES,
    KEY,
    build_star,
    chained_fences,
    checkpointed,
    fenced,
    fenced_unwritten,
    measured,
    read_tables,
    Tables,
    dimension,
    silver_lookups,
)
from tripstar.operators.star import resolve_keys
from tripstar.session import spread, work_dir
from tripstar.sources.control import mark_landed, pending_months as control_pending
from tripstar.sources import landing

APPROX_ERROR = 0.01


# -- trip shaping ------------------------------------------------------------------


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = read_tables(spark, tables_dir).trips
    return cast_trips(trips.withColumn("created_on", instant(now_micros())))


def trips_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip records typed under their silver names; values that do not fit become NULL."""
    return _typed(spark, tables_dir)


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_content_key(cast_trips(read_tables(spark, tables_dir).trips))


def trips_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with their SHA-256 content key over the ten hashed fields."""
    return _keyed(spark, tables_dir)


def trips_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed trips that pass all eleven validity rules; the rest are dropped."""
    return keep_valid(_keyed(spark, tables_dir))


def trip_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips with kilometres, minutes, speed and extra charge."""
    return add_measures(keep_valid(_keyed(spark, tables_dir)))


def trip_rejects_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validity rule, records breaking it and records breaking only it."""
    return diagnostics.rejects_by_rule(_keyed(spark, tables_dir))


# -- quartiles and fences ---------------------------------------------------------------


QUARTILE_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
    ]
)


def measure_quartiles(df: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Quartiles and fences of each fenced measure over all rows, independently.

    The three measures are stacked into (attribute, value) and handled as
    three groups of one selection, so the data is scanned once per round.
    """
    stack = ", ".join(f"'{c}', {c}" for c in FENCED_MEASURES)
    long = df.selectExpr(f"stack({len(FENCED_MEASURES)}, {stack}) as (attribute, value)")
    q = quantiles(long, "value", QUARTILES, ("attribute",), relative_error)
    rows = {r[0]: r for r in fence_rows(q)}
    out = [rows.get(c) or (c, 0, None, None, None, None) for c in FENCED_MEASURES]
    return df.sparkSession.createDataFrame(out, QUARTILE_SCHEMA)


def quartiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and fences of distance, duration and speed over all valid trips."""
    return measure_quartiles(measured(read_tables(spark, tables_dir).trips))


def quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles within 1% rank error, and fences, of each fenced measure."""
    return measure_quartiles(measured(read_tables(spark, tables_dir).trips), APPROX_ERROR)


def iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured trips whose distance lies within its exact interquartile fences."""
    kept, _ = fence_filter(measured(read_tables(spark, tables_dir).trips), "trip_distance")
    return kept


def iqr_filter_chained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, then duration, then speed fences, each on the previous survivors (exact)."""
    return fenced(measured(read_tables(spark, tables_dir).trips))


def iqr_filter_chained_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chained fences with quartiles at 1% rank error, the refresh default."""
    return fenced(measured(read_tables(spark, tables_dir).trips), APPROX_ERROR)


BATCH_FENCE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("pass_no", T.IntegerType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("q1", T.DoubleType()),
        T.StructField("q3", T.DoubleType()),
        T.StructField("lower_fence", T.DoubleType()),
        T.StructField("upper_fence", T.DoubleType()),
        T.StructField("rows_out", T.LongType()),
    ]
)


def batch_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing month: exact fences and row counts of each chained pass."""
    m = measured(read_tables(spark, tables_dir).trips)
    groups = ("year", "month")
    survivors, passes = chained_fence_filter(
        m, FENCED_MEASURES, group_cols=groups, count_rows=True
    )
    final = {
        (r["year"], r["month"]): r["count"] for r in survivors.groupBy(*groups).count().collect()
    }
    # Every batch gets a row per pass, also once an earlier pass kept none of it.
    batches = sorted(passes[0].rows_in) if passes else []
    out = []
    for i, p in enumerate(passes):
        fences_by_group = {r[:2]: r for r in p.fences}
        nxt = passes[i + 1].rows_in if i + 1 < len(passes) else final
        for g in batches:
            f = fences_by_group.get(g)
            q1, q3, lf, uf = (f[3], f[4], f[5], f[6]) if f else (None, None, None, None)
            rows_in = p.rows_in.get(g, 0)
            out.append((*g, p.column, p.pass_no, rows_in, q1, q3, lf, uf, nxt.get(g, 0)))
    return spark.createDataFrame(out, BATCH_FENCE_SCHEMA)


# -- keys and merges ------------------------------------------------------------------------


def dedup_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One measured trip per content key, the smallest year and month winning."""
    m = measured(read_tables(spark, tables_dir).trips)
    return one_trip_per_key(m, KEY)


def resolve_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's dimension surrogate keys and labels for both zone roles, payment and type."""
    t = read_tables(spark, tables_dir)
    one = one_trip_per_key(measured(t.trips), KEY)
    lk = silver_lookups(t)
    dz, dp, dt = (checkpointed(dimension(lk[k], k)) for k in ("zone", "payment", "type"))
    return resolve_keys(one, dz, dp, dt).select(
        F.col(KEY).alias("trip_id"),
        "pickup_zone_id",
        "pickup_zone_sk",
        "pickup_borough",
        "dropoff_zone_id",
        "dropoff_zone_sk",
        "dropoff_borough",
        "payment_id",
        "payment_type_sk",
        "payment_type",
        "trip_type_id",
        "trip_type_sk",
        "trip_type",
    )


def unmatched_dimension_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip codes without a dimension member, per role, with their distinct trips."""
    t = read_tables(spark, tables_dir)
    one = one_trip_per_key(measured(t.trips), KEY)
    lk = silver_lookups(t)
    return diagnostics.unmatched_codes(
        one,
        lk["zone"],
        lk["payment"],
        lk["type"],
    )


# -- business reports ----------------------------------------------------------------------


def _exact_star(spark: SparkSession, tables_dir: str):
    return build_star(read_tables(spark, tables_dir), relative_error=0.0)


def payment_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods ranked by number of trips in the exact fact."""
    s = _exact_star(spark, tables_dir)
    return reports.payment_preference(s.fact, s.dim_payment)


def payment_fare_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment methods ranked by fare revenue in the exact fact."""
    s = _exact_star(spark, tables_dir)
    return reports.payment_fare_revenue(s.fact, s.dim_payment)


def borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup boroughs ranked by total revenue in the exact fact."""
    s = _exact_star(spark, tables_dir)
    return reports.borough_revenue(s.fact, s.dim_zone, "pickup")


def borough_revenue_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off boroughs ranked by total revenue (the zone dimension's second role)."""
    s = _exact_star(spark, tables_dir)
    return reports.borough_revenue(s.fact, s.dim_zone, "dropoff")


def monthly_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average kilometres per stored (year, month) of the exact fact."""
    return reports.monthly_avg_distance(_exact_star(spark, tables_dir).fact)


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, passengers, revenues, mean duration and mean speed."""
    return reports.monthly_trip_summary(_exact_star(spark, tables_dir).fact)


def monthly_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment method in each month's trips."""
    s = _exact_star(spark, tables_dir)
    return reports.monthly_payment_mix(s.fact, s.dim_payment)


def pickup_zone_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and share of all trips per pickup zone."""
    s = _exact_star(spark, tables_dir)
    return reports.pickup_zone_trip_counts(s.fact, s.dim_zone)


def zone_pair_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per (pickup zone, drop-off zone) pair."""
    s = _exact_star(spark, tables_dir)
    return reports.zone_pair_revenue(s.fact, s.dim_zone)


def flagship_fare_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare revenue per payment label straight from raw trips and the lookup.

    Trips: measures, exact chained fences, one row per key.  Lookup: typed
    and trimmed, NULL codes dropped, the smallest label per code.  Nothing is
    written: the fences come from a cache of the three measures alone, and one
    more pass over the raw trips applies them.
    """
    t = read_tables(spark, tables_dir)
    one = one_trip_per_key(fenced_unwritten(measured_trips(spread(t.trips))), KEY)
    labels = normalize_payment(t.payments).where(F.col("payment_type_id").isNotNull())
    labels = labels.groupBy("payment_type_id").agg(F.min("payment_type").alias("payment_type"))
    return reports.fare_revenue_by_label(one, labels)


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance by pickup weekday and hour."""
    return reports.hourly_demand(_exact_star(spark, tables_dir).fact)


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance from each pickup borough to each drop-off borough."""
    s = _exact_star(spark, tables_dir)
    return reports.borough_flows(s.fact, s.dim_zone)


# -- diagnostics ----------------------------------------------------------------------------


def quality_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per landing month at each silver stage, with exact one-batch fences."""
    t = read_tables(spark, tables_dir)
    m = measured(t.trips)
    _, passes = chained_fence_filter(m, FENCED_MEASURES)
    fences = [
        (p.column, p.fences[0][3], p.fences[0][4]) if p.fences else (p.column, None, None)
        for p in passes
    ]
    return diagnostics.quality_funnel(t.trips, m, fences)


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip record that the silver load drops (exact fences, all trips one batch), with the reasons.

    The rejected records are kept in a table of their own, from which the result is read.
    """
    keyed = add_content_key(cast_trips(spread(read_tables(spark, tables_dir).trips), keep=("file_name",)))
    bounds = chained_fences(add_measures(keep_valid(keyed)))
    columns = ["file_name", *[c for c in keyed.columns if c != "file_name"]]
    return checkpointed(diagnostics.rejected_trips(keyed.select(*columns), bounds))


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content keys held by several landed records, with their copies, files and months."""
    trips = read_tables(spark, tables_dir).trips
    keyed = add_content_key(cast_trips(trips, keep=("file_name",)))
    return diagnostics.duplicate_trip_keys(keyed)


def late_partition_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips whose pickup month differs from their landing folder's month."""
    return diagnostics.late_partition_trips(trips_valid(spark, tables_dir))


def landed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: folder month, records, pickup range and records outside the month."""
    return diagnostics.landed_file_summary(read_tables(spark, tables_dir).trips)


# -- control and lookups --------------------------------------------------------------------


def pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled months of the control table, numbered in fetch order."""
    return control_pending(read_tables(spark, tables_dir).control)


def mark_months_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control table with every month that has trip records disabled."""
    t = read_tables(spark, tables_dir)
    return mark_landed(t.control, t.trips.select("year", "month").distinct())


def payment_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment lookup with integer codes and trimmed labels."""
    return normalize_payment(read_tables(spark, tables_dir).payments)


def trip_type_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-type lookup with integer codes and trimmed descriptions."""
    return normalize_trip_type(read_tables(spark, tables_dir).types)


def zone_normalize_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lookup with integer codes, trimmed labels and the name split at '/'."""
    return normalize_zone(read_tables(spark, tables_dir).zones)


# -- landing and the lake ------------------------------------------------------------------


def _sources(t, every_month: bool = False) -> flows.Sources:
    control = all_months(t.trips) if every_month else t.control
    return flows.Sources(t.trips, t.zones, t.payments, t.types, control)


def all_months(trips: DataFrame) -> DataFrame:
    """A control table that enables every month the trips have."""
    months = trips.select(F.col("year").cast("string"), F.col("month").cast("string")).distinct()
    return months.withColumn("enabled", F.lit(True))


def land_trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land pending months, disable those that landed in the control table, and report all."""
    t = read_tables(spark, tables_dir)
    return flows.land_months(new_lake(spark, "landing", tables_dir), t.trips, t.control).report


def land_lookup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each lookup source file as one quoted CSV and prove it reads back unchanged."""
    t = read_tables(spark, tables_dir)
    return land_lookups_into(Lake(spark, work_dir(spark, "landing")), t)


def new_lake(spark: SparkSession, label: str, tables_dir: str) -> Lake:
    """An empty lake in a folder of its own, with buckets for the trips of ``tables_dir``."""
    return Lake(spark, work_dir(spark, label), buckets_for(spark, f"{tables_dir.rstrip('/')}/taxi_trips.parquet"))


def schema_declare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the lake's tables, load the payment lookup, declare again, and list every column.

    Shows that a declaration keeps the rows of tables that exist.  One row per
    table and column: type, whether NULL is allowed, place among the partition
    columns (NULL if none) and the table's row count.
    """
    lake = new_lake(spark, "lake", tables_dir)
    lake.declare()
    land_lookups_into(lake, read_tables(spark, tables_dir))
    flows.load_bronze_lookup(lake, "payment")
    lake.declare()
    rows = []
    for name, spec in TABLES.items():
        count = lake.read(name).count()
        place = {c: i for i, c in enumerate(spec.partitions, 1)}
        rows += [(name, f.name, f.dataType.simpleString(), f.nullable, place.get(f.name), count) for f in spec.schema]
    columns = "table_name string, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, f"{columns}, partition_position int, table_rows bigint")


BRONZE_TABLES = ["bronze.green_trip", "bronze.zone", "bronze.payment", "bronze.type"]


def source_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land pending months and lookups and load them into the four bronze tables; rows per table."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.source_to_bronze(lake, _sources(read_tables(spark, tables_dir)))
    rows = [(name, lake.read(name).count()) for name in BRONZE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def bronze_lookups_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the lookup files and load them once; rows per (table, source file)."""
    t = read_tables(spark, tables_dir)
    lake = new_lake(spark, "lake", tables_dir)
    lake.declare()
    land_lookups_into(lake, t)
    for kind in flows.LOOKUPS:
        flows.load_bronze_lookup(lake, kind)
    return lookup_load_summary(lake)


def land_lookups_into(lake: Lake, t: Tables) -> DataFrame:
    """Land the three lookup tables as CSV files under the lake root."""
    return landing.land_lookup_files(
        lake.spark, {"zone": t.zones, "payment": t.payments, "type": t.types}, lake.root
    )


def lookup_load_summary(lake: Lake) -> DataFrame:
    """Rows per bronze lookup table and source file (path relative to the lake root)."""
    root = lake.fs.qualify(lake.root)
    parts = []
    for kind, spec in flows.LOOKUPS.items():
        df = lake.read(spec.bronze)
        rel = F.regexp_replace(F.col("file_name"), "^" + re.escape(root) + "/", "")
        parts.append(
            df.select(F.lit(spec.bronze).alias("table_name"), rel.alias("file_name"))
            .groupBy("table_name", "file_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First refresh from empty storage; rows per table afterwards."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.refresh(lake, _sources(read_tables(spark, tables_dir)))
    return flows.table_counts(lake)


def full_refresh_lake(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> Lake:
    """A lake after one full refresh of every month from empty storage."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.refresh(lake, _sources(read_tables(spark, tables_dir), every_month=True), relative_error=relative_error)
    return lake


def rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the fact when all history, first fenced as one batch, is rebuilt month by month."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.refresh(lake, _sources(read_tables(spark, tables_dir)), relative_error=0.0)
    return restate.rebuild_from_bronze(lake)


def silver_trips_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips as one bronze batch into an empty silver table."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.source_to_bronze(lake, _sources(read_tables(spark, tables_dir), every_month=True))
    flows.refresh_silver_trips(lake)
    return lake.read("silver.green_trip").drop("batch_id")


def _lookup_silver(spark: SparkSession, tables_dir: str, kind: str) -> Lake:
    t = read_tables(spark, tables_dir)
    lake = new_lake(spark, "lake", tables_dir)
    lake.declare()
    land_lookups_into(lake, t)
    flows.load_bronze_lookup(lake, kind)
    flows.refresh_silver_lookup(lake, kind)
    return lake


def silver_zones_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver zone table after loading both zone files (first file wins per code)."""
    lake = _lookup_silver(spark, tables_dir, "zone")
    return lake.read("silver.zone").drop("batch_id")


def silver_payments_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver payment table after loading the payment lookup."""
    lake = _lookup_silver(spark, tables_dir, "payment")
    return lake.read("silver.payment").drop("batch_id")


def silver_trip_types_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver trip-type table after loading the trip-type lookup."""
    lake = _lookup_silver(spark, tables_dir, "type")
    return lake.read("silver.type").drop("batch_id")


def _dimension_refresh(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    lake = _lookup_silver(spark, tables_dir, kind)
    flows.refresh_dimension(lake, kind)
    return lake.read(flows.LOOKUPS[kind].dim)


def gold_dim_zone_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension built from silver zones, with stable surrogate keys."""
    return _dimension_refresh(spark, tables_dir, "zone")


def gold_dim_payment_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment dimension built from silver payments, with stable surrogate keys."""
    return _dimension_refresh(spark, tables_dir, "payment")


def gold_dim_trip_type_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip-type dimension built from silver types, with stable surrogate keys."""
    return _dimension_refresh(spark, tables_dir, "type")


def gold_fact_trips_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact after a full refresh: one row per silver key with dimension keys."""
    lake = full_refresh_lake(spark, tables_dir)
    return lake.read("gold.fact_trips")


def lookup_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows of later files whose labels the insert-only silver merge ignored."""
    t = read_tables(spark, tables_dir)
    silver = silver_lookups(t)["zone"]
    norm = normalize_zone(t.zones).where(F.col("zone_id").isNotNull())
    first = norm.groupBy("zone_id").agg(F.min("file_name").alias("__f"))
    marked = norm.join(first, on="zone_id").withColumn(
        "__first", F.col("file_name") == F.col("__f")
    )
    return diagnostics.lookup_label_drift(marked.drop("__f"), silver)


def refresh_nothing_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh twice on the same inputs; report which tables changed."""
    t = read_tables(spark, tables_dir)
    lake = new_lake(spark, "lake", tables_dir)
    sources = _sources(t)
    flows.refresh(lake, sources)
    before = snapshot(lake)
    flows.refresh(lake, flows.Sources(t.trips, t.zones, t.payments, t.types, None))
    return compare_snapshots(lake, before, snapshot(lake), "unchanged")


def _digest(df: DataFrame, name: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """One row: table name, row count and exact sum of 64-bit row hashes.

    Independent of row order and partitioning; two tables with equal digests
    hold the same rows except with negligible probability.
    """
    cols = [c for c in df.columns if c not in drop]
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    )


def table_digest(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[int, int]:
    """Row count and exact row-hash sum of one frame."""
    row = _digest(df, "", drop).first()
    return int(row["n"]), int(row["h"])


def snapshot(
    lake: Lake, include_control: bool = True, views: dict | None = None, drop: tuple = ()
) -> dict[str, tuple[int, int]]:
    """Digests of every table (and of the control table), computed in one job."""
    frames = {name: lake.read(name) for name in TABLES}
    if include_control:
        frames["fetch_control"] = flows.control_table(lake)
    for name, fn in (views or {}).items():
        frames[name] = fn(frames[name])
    parts = [_digest(df, name, drop) for name, df in frames.items()]
    rows = reduce(DataFrame.unionByName, parts).collect()
    return {r["table_name"]: (int(r["n"]), int(r["h"])) for r in rows}


def compare_snapshots(lake: Lake, before: dict, after: dict, label: str) -> DataFrame:
    """(table_name, label) rows telling whether each table's digest stayed the same."""
    rows = [(name, before[name] == after[name]) for name in before]
    return lake.spark.createDataFrame(rows, f"table_name string, {label} boolean")


def star_schema_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity checks of the star schema after a full refresh; every count should be 0."""
    lake = new_lake(spark, "lake", tables_dir)
    flows.refresh(lake, _sources(read_tables(spark, tables_dir)))
    return diagnostics_star_checks(lake)


def diagnostics_star_checks(lake: Lake) -> DataFrame:
    """Integrity checks of a lake's fact and dimensions."""
    return star_checks(
        fact=lake.merge_target("gold.fact_trips"),
        dims={k: (lake.read(s.dim), s.code, s.sk) for k, s in flows.LOOKUPS.items()},
        silver=lake.merge_target("silver.green_trip"),
    )
