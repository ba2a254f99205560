"""Parquet table storage for the bronze, silver and gold layers.

Tables live under one root, ``<root>/<layer>/<table>``.  Large tables are written with
Spark's dynamic partition overwrite, which stages the new files of whole partitions and
swaps them in when its job commits, so a failed job leaves the old rows in place.

* Bronze and silver are append-only and carry ``batch_id`` as their first partition
  level, so a replay overwrites a batch and a change read prunes to new ones.
* Dimensions and the control table are small.  Each write adds a whole ``snapshot``
  folder; the newest one that Spark finished is the table, and older ones tell what
  changed.
* Silver trips and the fact are merge targets.  They are bucketed by their key and
  declared in Spark's catalog, so that a merge shuffles new rows only.

Each flow records the last batch it finished as a marker file under
``<root>/_progress/<flow>/``, written only after the flow's table write.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar import schemas as S
from tripstar.plans.fs import FileSystem
from tripstar.session import COMPACT, short_timestamps


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partition columns, whether it has batch folders, and the key of a merge target."""
    schema: T.StructType
    partitions: tuple[str, ...] = ()
    batched: bool = False  # batch_id folders (append-only layers)
    key: str | None = None  # merged on this column, and bucketed by it


TABLES: dict[str, TableSpec] = {
    "bronze.payment": TableSpec(S.BRONZE_PAYMENT, batched=True),
    "bronze.zone": TableSpec(S.BRONZE_ZONE, batched=True),
    "bronze.type": TableSpec(S.BRONZE_TYPE, batched=True),
    "bronze.green_trip": TableSpec(S.BRONZE_TRIP, ("year", "month"), batched=True),
    "silver.type": TableSpec(S.SILVER_TYPE, batched=True),
    "silver.zone": TableSpec(S.SILVER_ZONE, batched=True),
    "silver.payment": TableSpec(S.SILVER_PAYMENT, batched=True),
    "silver.green_trip": TableSpec(S.SILVER_TRIP, ("year", "month"), batched=True, key="deterministic_hash_key"),
    "gold.dim_payment": TableSpec(S.DIM_PAYMENT),
    "gold.dim_type": TableSpec(S.DIM_TYPE),
    "gold.dim_zone": TableSpec(S.DIM_ZONE),
    "gold.fact_trips": TableSpec(S.FACT_TRIPS, ("year", "month"), key="trip_id"),
}

# Trips that were withdrawn from the fact, with the surrogate keys they had.
WITHDRAWN = "gold.withdrawn_trips"

# Fences that silver trips were filtered by, one row for each batch and measure.
TRIP_FENCES = "silver.trip_fences"

# Landing layout under the root: trip months and the three lookup folders.
LANDING_TRIPS = "landing/trips"
LANDING_LOOKUPS = {
    "zone": "landing/trip_zone",
    "payment": "landing/trip_payment",
    "type": "landing/trip_type",
}


# Trip bytes, as the source stores them, that one bucket takes: about half a million trips.
# A merge task holds them in several sorts at once, which takes a kilobyte for each trip,
# while cached trips may fill half of the memory.
BUCKET_BYTES = 16 << 20


def buckets_for(spark: SparkSession, trips_path: str) -> int:
    """Buckets for a new lake that is to take in the trips stored below a path."""
    return max(8, -(-FileSystem(spark).size(trips_path) // BUCKET_BYTES))


def now_micros() -> int:
    """The current time in microseconds since the epoch."""
    return int(time.time() * 1_000_000)


def instant(micros: int):
    """A fixed processing time as a timestamp literal, the same in any time zone."""
    return F.timestamp_micros(F.lit(micros))


class Lake:
    """The tables of one lake root: paths, reads, writes and progress.

    ``buckets`` is the number of files that each partition of a merge target has, and
    must stay the same for the life of a lake.  A merge has one task for each; ``buckets_for``
    gives a number with which those tasks sort their trips in memory.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._catalogued: dict[str, str] = {}

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        """Folder of a table named 'layer.table'."""
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def landing(self, sub: str = "") -> str:
        """A folder of the landing area."""
        return f"{self.root}/{sub}".rstrip("/")

    def checkpoint(self, name: str) -> str:
        """Checkpoint folder of the stream that loads a table."""
        return f"{self.root}/_checkpoints/{name}"

    def staging(self, name: str) -> str:
        """A new staging folder for a write to a table."""
        return self.fs.scratch(f"{self.root}/_staging/{name}", "stage")

    # -- declaration and reads -------------------------------------------------
    def declare(self) -> None:
        """Create every table folder with its schema, if missing (idempotent)."""
        for name, spec in TABLES.items():
            marker = f"{self.path(name)}/_schema.json"
            if not self.fs.exists(marker):
                self.fs.touch(marker, spec.schema.json())

    def read_schema(self, name: str) -> T.StructType:
        """The schema a table reads with (batch_id added for batched tables)."""
        spec = TABLES[name]
        fields = list(spec.schema.fields)
        if spec.batched:
            fields = fields + list(S.BATCH.fields)
        return T.StructType(fields)

    def has_data(self, name: str) -> bool:
        """Whether the table folder holds any data."""
        return any(not n.startswith(("_", ".")) for n in self.fs.list_names(self.path(name)))

    def read(self, name: str) -> DataFrame:
        """Current rows of a table; a missing or empty table reads as empty."""
        schema = self.read_schema(name)
        spec = TABLES[name]
        if not spec.batched and not spec.partitions:
            return self.snapshot(self.path(name), schema)
        if not self.has_data(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[f.name for f in schema.fields])

    def snapshots(self, folder: str) -> list[int]:
        """Numbers of the finished snapshots below a folder, the newest last."""
        return [n for n in self._snapshot_numbers(folder) if self.fs.exists(f"{folder}/snapshot={n}/_SUCCESS")]

    def _snapshot_numbers(self, folder: str) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in self.fs.list_names(folder) if n.startswith("snapshot="))

    def snapshot(self, folder: str, schema: T.StructType, number: int | None = None) -> DataFrame:
        """The newest snapshot below a folder, or the one of a number; empty if there is none."""
        kept = self.snapshots(folder) if number is None else [number]
        if not kept:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/snapshot={kept[-1]}")

    def merge_target(self, name: str) -> DataFrame:
        """A table with a key as Spark's catalog knows it: joins on the key don't shuffle its rows."""
        return self.spark.table(self._catalog_name(name))

    def _catalog_name(self, name: str) -> str:
        if name not in self._catalogued:
            spec, root = TABLES[name], self.fs.qualify(self.root)
            table = f"{name.replace('.', '_')}_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex}"
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.read_schema(name))
            folders = ", ".join((*["batch_id"] * spec.batched, *spec.partitions))
            options = ", ".join(f"'{k}' '{v}'" for k, v in {"partitionOverwriteMode": "dynamic", **COMPACT}.items())
            location = self.path(name).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"OPTIONS ({options}) "
                f"PARTITIONED BY ({folders}) CLUSTERED BY ({spec.key}) SORTED BY ({spec.key}) INTO {self.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            if self.has_data(name):
                self.spark.catalog.recoverPartitions(table)
            self._catalogued[name] = table
        return self._catalogued[name]

    def batches(self, name: str) -> list[int]:
        """Batch ids present in a batched table, from its folder names."""
        out = []
        for n in self.fs.list_names(self.path(name)):
            if n.startswith("batch_id="):
                out.append(int(n.split("=", 1)[1]))
        return sorted(out)

    # -- progress ----------------------------------------------------------------
    def last_done(self, flow: str) -> int:
        """The last batch a flow recorded as finished, 0 if none."""
        names = self.fs.list_names(f"{self.root}/_progress/{flow}")
        done = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch=")]
        return max(done) if done else 0

    def record_done(self, flow: str, batch_id: int) -> None:
        """Record a flow's last finished batch; called only after its writes."""
        self.fs.touch(f"{self.root}/_progress/{flow}/batch={batch_id}", str(now_micros()))

    # -- writes ------------------------------------------------------------------
    def write_batches(self, name: str, df: DataFrame, batches: list[int] | None = None) -> None:
        """Publish rows of one or more batches into a batched table.

        Rows are written once and replace the (batch_id, ...) partitions that they have.
        ``df`` may read other batches of the table.  Of the ``batches`` named, nothing
        stays that a stopped run wrote, also in partitions which ``df`` lacks.
        """
        if TABLES[name].key:
            rows = df.repartition(self.buckets, TABLES[name].key)
            left = [place for place in self.partitions(name) if place["batch_id"] in batches] if batches else []
            if left:
                filled = [r.asDict() for r in rows.select(*left[0]).distinct().collect()]
                left = [place for place in left if place not in filled]
            self.publish(name, rows)
            for place in left:
                self.empty_partition(name, place)
            return
        cols = [f.name for f in self.read_schema(name).fields]
        self._overwrite(self.path(name), self.checked(name, df.select(*cols)), ("batch_id", *TABLES[name].partitions))
        self.declare_one(name)

    def publish(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the complete content of the partitions that they have in a merge target.

        They may be made from the table itself.  Rows dealt by the key, as joins with
        ``merge_target`` leave them, give one file for each bucket.
        """
        table = self._catalog_name(name)
        with short_timestamps(self.spark):
            self.checked(name, rows).select(*self.spark.table(table).columns).write.insertInto(table, overwrite=True)
        self.declare_one(name)

    def partitions(self, name: str) -> list[dict[str, int]]:
        """Column values of every partition of a merge target."""
        shown = self.spark.sql(f"SHOW PARTITIONS {self._catalog_name(name)}").collect()
        return [{k: int(v) for k, v in (x.split("=") for x in r[0].split("/"))} for r in shown]

    def empty_partition(self, name: str, place: dict[str, int]) -> None:
        """Leave no row in one partition of a merge target, whose column values are all given."""
        table = self._catalog_name(name)
        empty = self.spark.table(table).where("false").drop(*place)
        nothing = self.spark.createDataFrame([], empty.schema)
        where = ", ".join(f"{c} = {v}" for c, v in place.items())
        self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({where}) SELECT * FROM {{nothing}}", nothing=nothing)

    def last_trip_key(self) -> int:
        """The largest surrogate key that a trip has or had, 0 if there was none.

        A session of its own lets Spark answer from the Parquet footers, without reading
        rows; that needs the columns in the order of the files.
        """
        footers = self.spark.newSession()
        footers.conf.set("spark.sql.sources.useV1SourceList", "")
        footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        last = 0
        for name, schema in (("gold.fact_trips", S.FACT_TRIPS), (WITHDRAWN, S.WITHDRAWN_TRIPS)):
            if self.has_data(name):
                found = footers.read.schema(schema).parquet(self.path(name)).agg(F.max("trip_sk")).head()[0]
                last = max(last, found or 0)
        return last

    def checked(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with an error for every NULL in a column that the table declares NOT NULL."""
        for field in TABLES[name].schema.fields:
            if not field.nullable:
                stop = F.raise_error(F.lit(f"{name}: NULL {field.name}")).cast(field.dataType)
                df = df.withColumn(field.name, F.coalesce(F.col(field.name), stop))
        return df

    def write_snapshot(self, folder: str, df: DataFrame) -> None:
        """Write ``df`` as a new snapshot below a folder; earlier ones stay until storage rules remove them."""
        number = max(self._snapshot_numbers(folder), default=0) + 1
        df.write.parquet(f"{folder}/snapshot={number}")

    def write_whole(self, name: str, df: DataFrame) -> None:
        """Replace a whole small table with ``df``, which may be made from the table itself."""
        cols = [f.name for f in TABLES[name].schema.fields]
        self.write_snapshot(self.path(name), self.checked(name, df.select(*cols)))
        self.declare_one(name)

    def stored_fences(self) -> DataFrame:
        """The fences of every trip batch that was filtered by approximate quartiles."""
        if not self.has_data(TRIP_FENCES):
            return self.spark.createDataFrame([], S.TRIP_FENCES)
        return self.spark.read.schema(S.TRIP_FENCES).parquet(self.path(TRIP_FENCES))

    def store_fences(self, fences: DataFrame) -> None:
        """Keep fences of one or more batches; those of other batches and passes stay."""
        self._overwrite(self.path(TRIP_FENCES), fences.select(*S.columns(S.TRIP_FENCES)), ("batch_id", "pass"))

    def declare_one(self, name: str) -> None:
        """Declare one table if it is not declared yet."""
        marker = f"{self.path(name)}/_schema.json"
        if not self.fs.exists(marker):
            self.fs.touch(marker, TABLES[name].schema.json())

    def _overwrite(self, folder: str, rows: DataFrame, partitions: tuple[str, ...]) -> None:
        writer = rows.hint("rebalance", *partitions).write.partitionBy(*partitions).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
