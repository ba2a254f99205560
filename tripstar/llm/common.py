"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage with columnar files that survive the loss of an executor;
    later reads take only the columns they need.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in the order in which they were written.

    Spark reads large files first, whatever their place; their names and the rows'
    places in them tell the order.  A frame that is not a plain read of files is
    written first.
    """
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        df = staged(df, "ordered")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    return df.orderBy(F.length(part), part, "_metadata.file_path", "_metadata.row_index")


def free_name(stem: str, *frames: DataFrame) -> str:
    """A column name starting with ``stem`` that none of ``frames`` has."""
    taken = {c.lower() for df in frames for c in df.columns}
    name, n = stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def number_within(df: DataFrame, key: str, order: list[Column], spread: Column, out: str, buckets: int) -> DataFrame:
    """Number the rows of each ``key`` from 0 without a gap, in column ``out``.

    A key may hold any share of the rows: its rows are dealt by the hash
    ``spread`` over ``buckets`` sub-groups, each numbered by itself and shifted
    by the sizes of the sub-groups before it.  ``order`` must order rows fully
    for the numbers to be repeatable, and ``key`` must not be null.
    """
    part, turn, shift, size = (free_name(c, df) for c in ("part", "turn_in_part", "shift", "part_size"))
    dealt = df.withColumn(part, F.pmod(spread, F.lit(buckets)).cast("int"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(key, part).agg(F.count(F.lit(1)).alias(size))
    shifts = shifts.select(key, part, F.coalesce(F.sum(size).over(before), F.lit(0)).alias(shift))
    numbered = dealt.withColumn(turn, F.row_number().over(Window.partitionBy(key, part).orderBy(*order)) - 1)
    numbered = numbered.join(shifts, [key, part]).withColumn(out, (F.col(turn) + F.col(shift)).cast("long"))
    return numbered.drop(part, turn, shift)
