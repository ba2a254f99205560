"""The incremental refresh: landing, bronze, silver, gold, in dependency order.

Every flow reads only what its upstream added since the flow last finished
(batch folders newer than its progress marker), writes its result, and only
then records progress.  A flow rerun with nothing new does nothing; a replay
after a stop between the write and the progress record recomputes the same
rows and overwrites them in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar import schemas as S
from tripstar.functions.lookups import normalize_payment, normalize_trip_type, normalize_zone
from tripstar.functions.time import in_months, utc_year_month
from tripstar.functions.trips import measured_trips
from tripstar.operators.dedup import dedup_by_key, one_trip_per_key
from tripstar.operators.keys import number_in_blocks
from tripstar.operators.merge import new_rows, upsert
from tripstar.operators.quantiles import chained_fence_filter, keep_within
from tripstar.operators.reports import business_answers, partial_totals
from tripstar.operators.sketches import sketched, with_fences
from tripstar.operators.star import broadcast_if_small, fact_rows, resolve_keys
from tripstar.plans.lake import LANDING_LOOKUPS, LANDING_TRIPS, TABLES, Lake, instant, now_micros
from tripstar.session import dealt_checkpoint
from tripstar.sources.control import mark_landed, pending_months
from tripstar.sources.folder import read_lookup, read_months
from tripstar.sources.landing import CSV_OPTIONS, LandedMonths, land_lookup_files, land_trip_months
from tripstar.streaming.file_loads import load_new_files

KEY = "deterministic_hash_key"
FENCED_MEASURES = ("trip_distance", "trip_duration", "average_speed")
# Fences default to quartiles with 1% rank error; 0 selects exact quartiles.
DEFAULT_RELATIVE_ERROR = 0.01


@dataclass
class Sources:
    """Source data for a refresh.

    ``trips`` are the monthly source records (integer ``year``/``month`` name
    the month file); lookups carry the ``file_name`` of their source file and are
    None where the source did not deliver it.
    ``control`` seeds the stored control table on the first run, or replaces
    it when given again (as an operator editing the table would).
    """

    trips: DataFrame
    zones: DataFrame | None
    payments: DataFrame | None
    types: DataFrame | None
    control: DataFrame | None = None

    def lookups(self) -> dict[str, DataFrame | None]:
        """The lookups by kind."""
        return {"zone": self.zones, "payment": self.payments, "type": self.types}


@dataclass
class Refreshed:
    """What a refresh took in: missing lookups, every enabled month, and new facts by stored (year, month).

    ``months.report`` has a row for each month that was enabled when the refresh began;
    those without a file stay enabled.
    """

    missing_lookups: list[str]
    months: LandedMonths
    facts_added: dict[tuple[int, int], int] = field(default_factory=dict)


@dataclass(frozen=True)
class LookupSpec:
    """Where a lookup lives in each layer, its code, surrogate key and attributes."""
    bronze: str
    silver: str
    dim: str
    code: str
    sk: str
    attributes: tuple[str, ...]
    normalize: Callable[..., DataFrame]
    source_schema: object


LOOKUPS = {
    "zone": LookupSpec(
        "bronze.zone",
        "silver.zone",
        "gold.dim_zone",
        "zone_id",
        "zone_sk",
        ("borough", "service_zone", "zone1", "zone2"),
        normalize_zone,
        S.ZONE_SOURCE,
    ),
    "payment": LookupSpec(
        "bronze.payment",
        "silver.payment",
        "gold.dim_payment",
        "payment_type_id",
        "payment_type_sk",
        ("payment_type",),
        normalize_payment,
        S.PAYMENT_SOURCE,
    ),
    "type": LookupSpec(
        "bronze.type",
        "silver.type",
        "gold.dim_type",
        "trip_type_id",
        "trip_type_sk",
        ("trip_type",),
        normalize_trip_type,
        S.TYPE_SOURCE,
    ),
}


# -- landing and bronze --------------------------------------------------------


def control_table(lake: Lake, control: DataFrame | None = None) -> DataFrame:
    """The stored control table, seeded or replaced by ``control`` when given."""
    path = f"{lake.root}/control"
    if control is not None:
        lake.write_snapshot(path, control.select("year", "month", "enabled"))
    return lake.snapshot(path, S.CONTROL)


def land_months(lake: Lake, trips: DataFrame, control: DataFrame | None) -> LandedMonths:
    """Land pending trip months and disable the landed ones in the control table."""
    control = control_table(lake, control)
    landed = land_trip_months(lake.spark, control, trips, lake.landing(LANDING_TRIPS))
    if landed.landed:
        months = lake.spark.createDataFrame(landed.landed, "year int, month int")
        control_table(lake, mark_landed(control, months))
    return landed


def folder_sources(lake: Lake, folder: str, control: DataFrame | None = None) -> Sources:
    """The sources of a refresh from a folder of monthly trip files and lookup CSVs.

    Only files of months that ``control``, or else the stored control table, enables
    are read.  Lookup files start with ``trip_zone``, ``trip_payment`` or ``trip_type``.
    """
    wanted = pending_months(control_table(lake) if control is None else control).collect()
    trips = read_months(lake.spark, folder, [(int(r["year"]), int(r["month"])) for r in wanted])
    lookups = [
        read_lookup(lake.spark, folder, LANDING_LOOKUPS[kind].rsplit("/", 1)[1], spec.source_schema, LANDING_LOOKUPS[kind])
        for kind, spec in LOOKUPS.items()
    ]
    return Sources(trips, *lookups, control)


def land_sources(lake: Lake, sources: Sources) -> Refreshed:
    """Land pending trip months, disable them, and land the lookup files.

    Reports every enabled month and the kinds of lookup that have neither landed before
    nor been delivered now.
    """
    months = land_months(lake, sources.trips, sources.control)
    delivered = {kind: rows for kind, rows in sources.lookups().items() if rows is not None}
    land_lookup_files(lake.spark, delivered, lake.root)
    landed = {kind for kind in LOOKUPS if lake.fs.list_files(lake.landing(LANDING_LOOKUPS[kind]), ".csv")}
    return Refreshed([kind for kind in LOOKUPS if kind not in delivered and kind not in landed], months)


def load_bronze_trips(lake: Lake) -> list[int]:
    """Load newly landed trip files once into bronze; returns the batch ids written."""
    source = lake.landing(LANDING_TRIPS)
    if not lake.fs.exists(source):
        return []
    schema = StructType(S.TRIP_SOURCE.fields + S.LANDING_PARTITIONS.fields)
    return load_new_files(
        lake.spark,
        fmt="parquet",
        source_dir=source,
        schema=schema,
        table_dir=lake.path("bronze.green_trip"),
        checkpoint_dir=lake.checkpoint("bronze.green_trip"),
        partition_by=("year", "month"),
    ).batches


def load_bronze_lookup(lake: Lake, kind: str) -> list[int]:
    """Load newly landed lookup CSVs once into their bronze table."""
    spec = LOOKUPS[kind]
    source = lake.landing(LANDING_LOOKUPS[kind])
    if not lake.fs.exists(source):
        return []
    return load_new_files(
        lake.spark,
        fmt="csv",
        source_dir=source,
        schema=spec.source_schema,
        options=CSV_OPTIONS,
        table_dir=lake.path(spec.bronze),
        checkpoint_dir=lake.checkpoint(spec.bronze),
    ).batches


def together(*flows: Callable[[], object]) -> None:
    """Run independent flows at the same time, so that small ones fill the cluster's gaps.

    All of them end before this returns; the first failure is raised then, and what
    depends on them doesn't start.
    """
    with ThreadPoolExecutor(len(flows)) as pool:
        running = [pool.submit(flow) for flow in flows]
    for flow in running:
        flow.result()


def source_to_bronze(lake: Lake, sources: Sources) -> Refreshed:
    """Declare the tables, land what is pending and load every new file into bronze.

    Nothing is loaded while a lookup is missing; months that landed meanwhile are
    loaded once it has arrived.  Returns what landed and what is missing.
    """
    lake.declare()
    found = land_sources(lake, sources)
    if not found.missing_lookups:
        together(partial(load_bronze_trips, lake), *[partial(load_bronze_lookup, lake, kind) for kind in LOOKUPS])
    return found


# -- silver ------------------------------------------------------------------------


def pending_batches(lake: Lake, upstream: str, flow: str, latest_only: bool) -> list[int]:
    """Upstream batches a flow has not finished (or only the newest one)."""
    present = lake.batches(upstream)
    if latest_only:
        return present[-1:]
    done = lake.last_done(flow)
    return [b for b in present if b > done]


def fence_batches(lake: Lake, measured: DataFrame, relative_error: float, batches: list[int]) -> DataFrame:
    """Chained distance, duration, speed fences, each batch by its own quartiles.

    Approximate fences are stored before they are used, with the sketches behind them.  A
    batch that is read again, after a stop or by a latest-only run, gets the same fences.
    """
    if not relative_error:
        return chained_fence_filter(measured, FENCED_MEASURES, group_cols=("batch_id",))[0]
    survivors = measured
    for number, measure in enumerate(FENCED_MEASURES, 1):

        def stored() -> list[tuple]:
            found = lake.stored_fences().where(F.col("batch_id").isin(batches) & (F.col("pass") == number))
            return [tuple(r) for r in found.select("batch_id", "lower_fence", "upper_fence").collect()]

        lacking = set(batches) - {batch for batch, *_ in stored()}
        if lacking:
            sketches = sketched(survivors.where(F.col("batch_id").isin(lacking)), measure, ["batch_id"], relative_error)
            lake.store_fences(with_fences(sketches).withColumns({"measure": F.lit(measure), "pass": F.lit(number)}))
        survivors = keep_within(survivors, measure, ["batch_id"], stored())
    return survivors


def first_batch_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows from the earliest batch holding their key (all repeats of that batch)."""
    first = F.min("batch_id").over(Window.partitionBy(key))
    return df.withColumn("__first", first).where(F.col("batch_id") == F.col("__first")).drop("__first")


def refresh_silver_trips(
    lake: Lake, relative_error: float = DEFAULT_RELATIVE_ERROR, latest_only: bool = False
) -> list[int]:
    """Type, key, validate, measure and fence new bronze batches into silver.

    Each batch is fenced by its own quartiles; survivors whose key silver does
    not hold from an earlier batch are inserted (repeats within the batch
    included).  With ``latest_only`` only the newest bronze batch is read, as
    a latest-version change read would.
    """
    flow = "silver.green_trip"
    todo = pending_batches(lake, "bronze.green_trip", flow, latest_only)
    if not todo:
        return []
    bronze = lake.read("bronze.green_trip").where(F.col("batch_id").isin(todo))
    measured = measured_trips(bronze, keep=("created_on", "batch_id"), buckets=lake.buckets)
    measured = measured.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        survivors = fence_batches(lake, measured, relative_error, todo)
        if len(todo) > 1:
            survivors = first_batch_rows(survivors, KEY)
        months = pickup_months(survivors)
        # keys of earlier batches: read for the pickup months at hand, and where they are
        earlier = lake.merge_target(flow).where((F.col("batch_id") < min(todo)) & in_months(F.col("pickup_datetime"), months))
        fresh = survivors.join(earlier.select(KEY), on=KEY, how="left_anti")
        lake.write_batches(flow, fresh.withColumn("modified_on", instant(now_micros())), todo)
    finally:
        measured.unpersist()
    lake.record_done(flow, max(todo))
    return todo


def refresh_silver_lookup(lake: Lake, kind: str) -> list[int]:
    """Insert normalized lookup rows with codes silver does not hold yet.

    Within the new bronze rows each code is taken from its first file (by
    batch, then file name), repeats of that file included; rows with a NULL
    code are dropped so a rerun stays idempotent.
    """
    spec = LOOKUPS[kind]
    todo = pending_batches(lake, spec.bronze, spec.silver, latest_only=False)
    if not todo:
        return []
    rows = lake.read(spec.bronze).where(F.col("batch_id").isin(todo))
    norm = spec.normalize(rows, keep=("file_name", "created_on", "batch_id")).where(
        F.col(spec.code).isNotNull()
    )
    first = norm.groupBy(spec.code).agg(F.min(F.struct("batch_id", "file_name")).alias("__first"))
    fresh = (
        norm.join(first, on=spec.code)
        .where(F.struct("batch_id", "file_name") == F.col("__first"))
        .drop("__first", "file_name")
    )
    earlier = lake.read(spec.silver).where(F.col("batch_id") < min(todo))
    stamped = new_rows(earlier, fresh, spec.code).withColumn("modified_on", instant(now_micros()))
    lake.write_batches(spec.silver, stamped)
    lake.record_done(spec.silver, max(todo))
    return todo


# -- gold ----------------------------------------------------------------------------


def changed_range(lake: Lake, flow: str, upstream_flow: str, latest_only: bool = False):
    """The (after, up to) batch range a downstream flow still has to read, or None."""
    done, upstream_done = lake.last_done(flow), lake.last_done(upstream_flow)
    if latest_only:
        return (upstream_done - 1, upstream_done) if upstream_done else None
    return (done, upstream_done) if upstream_done > done else None


def refresh_dimension(lake: Lake, kind: str) -> bool:
    """Type 1 upsert of new silver lookup rows into a dimension (rewritten whole)."""
    spec = LOOKUPS[kind]
    rng = changed_range(lake, spec.dim, spec.silver)
    if rng is None:
        return False
    lo, hi = rng
    changes = lake.read(spec.silver).where((F.col("batch_id") > lo) & (F.col("batch_id") <= hi))
    one = dedup_by_key(
        changes.select(spec.code, *spec.attributes, "batch_id"),
        spec.code,
        order=spec.attributes,
        newest_first="batch_id",
    )
    target = lake.read(spec.dim)
    lake.write_whole(spec.dim, upsert(target, one, spec.code, spec.sk, list(spec.attributes)))
    lake.record_done(spec.dim, hi)
    return True


FACT_SOURCE_COLUMNS = [c for c in S.columns(S.TRIP_MEASURED)]


def fact_source_rows(lake: Lake, lo: int, hi: int) -> DataFrame:
    """Fact rows (no trip_sk) for silver batches lo < batch_id <= hi.

    One row per key (newest batch, then smallest year and month) with the
    dimension keys resolved by code against the current dimensions.
    """
    changes = lake.merge_target("silver.green_trip").where(
        (F.col("batch_id") > lo) & (F.col("batch_id") <= hi)
    )
    one = one_trip_per_key(changes.select(*FACT_SOURCE_COLUMNS, "batch_id"), KEY).drop("batch_id")
    dims = {k: lake.read(LOOKUPS[k].dim) for k in LOOKUPS}
    return fact_rows(resolve_keys(one, dims["zone"], dims["payment"], dims["type"]))


def pickup_months(df: DataFrame) -> list[int]:
    """Distinct pickup months (yyyymm) of a frame: one value per calendar month."""
    months = df.select(utc_year_month(F.col("pickup_datetime")).alias("m")).distinct().collect()
    return sorted(r["m"] for r in months if r["m"] is not None)


def in_partitions(places: Iterable[tuple[int, int]]) -> Column:
    """Whether a row is stored under one of the (year, month) places."""
    return reduce(or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in places], F.lit(False))


def upsert_fact(lake: Lake, source: DataFrame) -> dict[tuple[int, int], int]:
    """Upsert fact rows (one per trip_id, no trip_sk) into the fact table.

    Matched trips take every new value, keep their trip_sk and may move to
    another (year, month) partition; new trips get keys above the largest one in use.
    Returns the number of new trips for every (year, month) that gained, lost or changed rows.

    A source that is dealt by trip_id, as silver is, is read where it lies: once for the
    partitions that it touches, and once for the partition overwrite that publishes it
    together with the other rows of every partition that gains, loses or changes rows.
    Any other source is made and moved again each time; ``dealt_checkpoint`` deals it once.
    A partition that loses all its rows is emptied after that; a replay of an upsert
    that stopped in between finds both places of a moved trip and empties the old one.
    """
    flow = "gold.fact_trips"
    stored = lake.merge_target(flow)
    known = stored.where(in_months(F.col("pickup_datetime"), pickup_months(source)))
    place = F.struct("year", "month")
    known = known.groupBy("trip_id").agg(F.min("trip_sk").alias("trip_sk"), F.collect_set(place).alias("places"))
    joined = source.repartition(lake.buckets, "trip_id").join(known, on="trip_id", how="left")
    counts = joined.groupBy("year", "month").agg(
        F.count_if(F.col("places").isNull()).alias("added"), F.array_distinct(F.flatten(F.collect_set("places"))).alias("before")
    )
    found = counts.collect()  # a row for each partition
    now = {(r["year"], r["month"]) for r in found}
    before = {tuple(p) for r in found for p in r["before"]}
    if found:
        others = stored.where(in_partitions(now | before)).join(source.select("trip_id"), on="trip_id", how="left_anti")
        left = before - now
        if left:
            left -= {tuple(r) for r in others.where(in_partitions(left)).select("year", "month").distinct().collect()}
        rows = number_in_blocks(joined.drop("places"), "trip_id", "trip_sk", lake.last_trip_key(), lake.buckets)
        lake.publish(flow, others.unionByName(rows))
        for year, month in left:
            lake.empty_partition(flow, {"year": year, "month": month})
    return dict.fromkeys(before, 0) | {(r["year"], r["month"]): r["added"] for r in found}


def refresh_fact(lake: Lake, latest_only: bool = False) -> dict[tuple[int, int], int]:
    """Upsert the silver trips added since the last run into the fact on trip_id; new trips by (year, month)."""
    flow = "gold.fact_trips"
    rng = changed_range(lake, flow, "silver.green_trip", latest_only)
    if rng is None:
        return {}
    lo, hi = rng
    added = upsert_fact(lake, fact_source_rows(lake, lo, hi))
    lake.record_done(flow, hi)
    return added


#: Roles of the dimensions in the fact: its key, the code in silver, the lookup and the member's label.
FACT_ROLES = {
    "pickup_zone": ("pickup_zone_sk", "pickup_zone_id", "zone", "borough"),
    "dropoff_zone": ("dropoff_zone_sk", "dropoff_zone_id", "zone", "borough"),
    "payment": ("payment_type_sk", "payment_id", "payment", "payment_type"),
    "trip_type": ("trip_type_sk", "trip_type_id", "type", "trip_type"),
}


def repair_fact_keys(lake: Lake) -> DataFrame:
    """Fill NULL dimension keys of stored facts whose members have arrived since.

    A key is found by the code of the fact's silver trip; without a member it stays
    NULL.  Only partitions with repaired facts are rewritten, and nothing but NULL
    keys changes.  Returns one row per repaired key: ``trip_id``, ``role``, ``code``,
    ``member_sk`` and ``label``.
    """
    flow = "gold.fact_trips"
    fact = lake.merge_target(flow)
    keys = [key for key, *_ in FACT_ROLES.values()]
    lacking = fact.where(reduce(or_, [F.col(k).isNull() for k in keys])).select("trip_id", "year", "month", *keys)
    trips = lake.merge_target("silver.green_trip").select(*FACT_SOURCE_COLUMNS, "batch_id")
    trips = trips.join(lacking.select(F.col("trip_id").alias(KEY)), on=KEY, how="left_semi")
    one = one_trip_per_key(trips, KEY)
    codes = one.select(F.col(KEY).alias("trip_id"), *[code for _, code, *_ in FACT_ROLES.values()])
    open_keys = F.array(
        *[
            F.struct(F.lit(role).alias("role"), F.col(code).alias("code"), F.col(key).isNull().alias("open"))
            for role, (key, code, *_) in FACT_ROLES.items()
        ]
    )
    members = [
        lake.read(LOOKUPS[kind].dim).select(
            F.lit(role).alias("role"),
            F.col(LOOKUPS[kind].code).alias("code"),
            F.col(LOOKUPS[kind].sk).alias("member_sk"),
            F.col(label).alias("label"),
        )
        for role, (_, _, kind, label) in FACT_ROLES.items()
    ]
    found = lacking.join(codes, on="trip_id").select("trip_id", "year", "month", F.inline(open_keys)).where("open")
    members = broadcast_if_small(reduce(DataFrame.union, members))
    repaired = dealt_checkpoint(found.drop("open").join(members, on=["role", "code"]), "trip_id", lake.buckets)
    affected = [(r["year"], r["month"]) for r in repaired.select("year", "month").distinct().collect()]
    if affected:
        new = repaired.groupBy("trip_id").agg(
            *[F.max(F.when(F.col("role") == role, F.col("member_sk"))).alias(f"new_{key}") for role, (key, *_) in FACT_ROLES.items()]
        )
        content = fact.where(in_partitions(affected)).join(new, on="trip_id", how="left")
        lake.publish(flow, content.withColumns({key: F.coalesce(key, f"new_{key}") for key in keys}))
    return repaired.select("trip_id", "role", "code", "member_sk", "label")


# -- answers ---------------------------------------------------------------------------


def _stored_result(lake: Lake, name: str, like: DataFrame) -> DataFrame:
    return lake.snapshot(lake.path(name), like.schema)


def renew_answers(lake: Lake, changed: Iterable[tuple[int, int]] = ()) -> None:
    """Bring the stored answers to the business questions up to the fact and its dimensions.

    Sums are kept by month.  Only months named in ``changed``, and those whose number of
    facts differs from the stored one, are added up again from the fact.
    """
    fact = lake.read("gold.fact_trips")
    sums = partial_totals(fact)
    kept = _stored_result(lake, "gold.monthly_totals", sums)
    now = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("facts"))
    then = kept.groupBy("year", "month").agg(F.sum("trips").alias("counted"))
    differ = now.join(then, on=["year", "month"], how="full_outer").where("not facts <=> counted")
    stale = {(r["year"], r["month"]) for r in differ.select("year", "month").collect()} | set(changed)
    if stale:
        fresh = partial_totals(fact.where(in_partitions(stale)))
        lake.write_snapshot(lake.path("gold.monthly_totals"), kept.where(~in_partitions(stale)).unionByName(fresh).coalesce(1))
        kept = _stored_result(lake, "gold.monthly_totals", sums)
    answers = business_answers(kept, lake.read("gold.dim_payment"), lake.read("gold.dim_zone"))
    rows = answers.collect()  # a row for each label and month
    if sorted(map(str, rows)) != sorted(map(str, _stored_result(lake, "gold.answers", answers).collect())):
        lake.write_snapshot(lake.path("gold.answers"), lake.spark.createDataFrame(rows, answers.schema).coalesce(1))


def stored_answers(lake: Lake) -> DataFrame:
    """The answers as the last refresh left them: question, label, year, month, trips, value and place."""
    return lake.snapshot(lake.path("gold.answers"), S.ANSWERS)


# -- everything ------------------------------------------------------------------------


def refresh(
    lake: Lake,
    sources: Sources,
    relative_error: float = DEFAULT_RELATIVE_ERROR,
    latest_only: bool = False,
) -> Refreshed:
    """One incremental refresh: declare, land, load, silver, dimensions, fact.

    Silver trips and the three lookups with their dimensions run side by side; the fact
    waits for all of them, and the stored answers follow it.  Returns what landed, which lookups are missing (while there
    are any, months land but no table changes) and how many facts are new.
    """
    found = source_to_bronze(lake, sources)
    if found.missing_lookups:
        return found

    def lookup(kind: str) -> None:
        refresh_silver_lookup(lake, kind)
        refresh_dimension(lake, kind)

    together(partial(refresh_silver_trips, lake, relative_error, latest_only), *[partial(lookup, kind) for kind in LOOKUPS])
    found.facts_added = refresh_fact(lake, latest_only)
    renew_answers(lake, found.facts_added)
    return found


def table_counts(lake: Lake) -> DataFrame:
    """Rows per declared table of a lake."""
    rows = [(name, lake.read(name).count()) for name in TABLES]
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint")
