"""Landing copies: monthly trip records and lookup CSV files.

Trip months are written in one Spark job into ``year=YYYY/month=MM`` folders
with dynamic partition overwrite, each row by the task that reads it, so that
no row is shuffled and a month folder only appears once its files are
complete.  A month whose folder
already exists is not copied again: a file stream would otherwise see the
new part files as new data.

Lookups are fixed-size files (a few hundred rows); each is written as one
quoted CSV file under its own name, then read back to prove the round trip.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans.fs import FileSystem
from tripstar.schemas import LANDING_PARTITIONS, TRIP_SOURCE, TRIP_SOURCE_COLUMNS
from tripstar.session import unsorted_partitions
from tripstar.sources.control import pending_months

# CSV dialect of landed lookups: header, comma, every field quoted, backslash
# escapes; white space and line breaks are kept as they are on write and read.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def month_folder(landing_dir: str, year: str, month: str) -> str:
    """Landing folder of one month: year=YYYY/month=MM."""
    return f"{landing_dir.rstrip('/')}/year={int(year):04d}/month={int(month):02d}"


def _months_filter(months: list[tuple[int, int]]):
    return reduce(
        or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in months], F.lit(False)
    )


LAND_REPORT = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("landed", T.BooleanType()),
        T.StructField("records", T.LongType()),
    ]
)


@dataclass
class LandedMonths:
    """Outcome of landing: the report and the months landed or missing."""
    report: DataFrame  # year, month (text), landed, records; in fetch order
    landed: list[tuple[int, int]]  # months that now have a landing folder
    missing: list[tuple[str, str]]  # pending months without source records


def _digests(rows: DataFrame, months: list[tuple[int, int]]) -> dict[tuple[int, int], tuple]:
    """Row count and sum of row hashes of each month, whatever the order of its rows."""
    hashed = F.sum(F.xxhash64(*TRIP_SOURCE_COLUMNS).cast("decimal(38,0)"))
    found = rows.where(_months_filter(months)).groupBy("year", "month").agg(F.count(F.lit(1)), hashed)
    return {(int(r[0]), int(r[1])): (r[2], r[3]) for r in found.collect()}


def _files_mark(fs: FileSystem, landing_dir: str, month: tuple[int, int]) -> str:
    """A name for the files that are now in a month's folder, '' if there is no folder."""
    folder = month_folder(landing_dir, *map(str, month))
    files = sorted(n for n in fs.list_names(folder) if n.endswith(".parquet"))
    return f"{month[0]:04d}-{month[1]:02d}-{hashlib.sha256('/'.join(files).encode()).hexdigest()}" if files else ""


def land_trip_months(
    spark: SparkSession, control: DataFrame, source: DataFrame, landing_dir: str
) -> LandedMonths:
    """Copy each pending month's records into ``landing_dir/year=YYYY/month=MM``.

    ``source`` holds the source records with integer ``year`` and ``month``
    naming the month file they belong to.  Only the 20 source columns are
    written, values and repeats unchanged.  Months without records are
    reported (landed false) and left for a later run.  A month that has landed
    before lands again, in new files, if its source records have changed.

    One pass over the pending months gives their row counts and digests.  A marker keeps
    the digest of what a month's files hold, so that an unchanged month is known without
    reading them; only months whose files have no marker, as a stopped run leaves them, are read.
    """
    fs = FileSystem(spark)
    # One row per calendar month: metadata, bounded by the control table.
    pending = [(r["year"], r["month"]) for r in pending_months(control).orderBy("fetch_order").collect()]
    months = [(int(y), int(m)) for y, m in pending]
    digests = _digests(source, months) if months else {}
    counts = {ym: n for ym, (n, _) in digests.items()}
    todo = [ym for ym in months if ym in digests]
    marks_dir = f"{landing_dir.rstrip('/')}/_digests"
    marks = {name.rsplit("_", 2)[0]: name for name in fs.list_names(marks_dir)}
    files = {ym: _files_mark(fs, landing_dir, ym) for ym in todo}
    same = {ym for ym in todo if marks.get(files[ym]) == "{}_{}_{}".format(files[ym], *digests[ym])}
    unsure = [ym for ym in todo if files[ym] and files[ym] not in marks]
    if unsure:
        landed = spark.read.schema(T.StructType(TRIP_SOURCE.fields + LANDING_PARTITIONS.fields)).parquet(landing_dir)
        old = _digests(landed, unsure)
        unsure = [ym for ym in unsure if old.get(ym) == digests[ym]]
    todo = [ym for ym in todo if ym not in same and ym not in unsure]
    if todo:
        # Every task writes the months that it reads: a source comes in files of
        # one or few months, and moving all its rows would cost more than it tidies.
        rows = source.where(_months_filter(todo)).select(
            *TRIP_SOURCE_COLUMNS,
            F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
            F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        )
        writer = rows.write.partitionBy("year", "month").mode("overwrite")
        with unsorted_partitions(spark):
            writer.options(partitionOverwriteMode="dynamic", compression="zstd").parquet(landing_dir)
    for ym in todo + unsure:
        fs.touch("{}/{}_{}_{}".format(marks_dir, _files_mark(fs, landing_dir, ym), *digests[ym]))
    report = [(y, m, counts.get((int(y), int(m)), 0) > 0, counts.get((int(y), int(m)), 0)) for y, m in pending]
    return LandedMonths(
        report=spark.createDataFrame(report, LAND_REPORT),
        landed=[ym for ym in months if counts.get(ym, 0) > 0],
        missing=[(y, m) for y, m in pending if counts.get((int(y), int(m)), 0) == 0],
    )


def write_single_csv(df: DataFrame, dest: str, scratch_parent: str) -> None:
    """Write a small, bounded frame as exactly one CSV file at ``dest``."""
    fs = FileSystem(df.sparkSession)
    tmp = fs.scratch(scratch_parent, "csv")
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(tmp)
    parts = fs.list_files(tmp, ".csv")
    fs.rename(parts[0], dest)
    fs.delete_own(tmp)


def land_lookup_files(
    spark: SparkSession, lookups: dict[str, DataFrame], root: str
) -> DataFrame:
    """Write each lookup source file as one CSV at ``root/<file_name>``.

    ``lookups`` maps a lookup name ('zone', 'payment', 'type') to its rows,
    each carrying the ``file_name`` of the source file it belongs to.  Files
    already landed are left as they are.  Returns (lookup, file_name,
    row_count, rows_equal), rows_equal counting rows that read back equal to
    their source row field by field.
    """
    fs = FileSystem(spark)
    scratch = f"{root.rstrip('/')}/_scratch"
    reports = [spark.createDataFrame([], "lookup string, file_name string, row_count long, rows_equal long")]
    for name, df in lookups.items():
        cols = [c for c in df.columns if c != "file_name"]
        files = sorted(r["file_name"] for r in df.select("file_name").distinct().collect())
        for f in files:
            dest = f"{root.rstrip('/')}/{f.lstrip('/')}"
            rows = df.where(F.col("file_name") == f).select(*cols)
            if not fs.exists(dest):
                write_single_csv(rows, dest, scratch)
            schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
            back = spark.read.options(**CSV_OPTIONS).schema(schema).csv(dest)
            reports.append(_round_trip(name, f, rows, back))
    return reduce(DataFrame.unionByName, reports)


def _round_trip(name: str, file_name: str, src: DataFrame, back: DataFrame) -> DataFrame:
    cols = src.columns
    a = src.groupBy(*cols).count().withColumnRenamed("count", "__a")
    b = back.groupBy(*cols).count().withColumnRenamed("count", "__b")
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])
    joined = a.join(b, cond, "left")
    return joined.agg(
        F.lit(name).alias("lookup"),
        F.lit(file_name).alias("file_name"),
        F.coalesce(F.sum("__a"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.least("__a", F.coalesce("__b", F.lit(0)))), F.lit(0))
        .cast("long")
        .alias("rows_equal"),
    )
