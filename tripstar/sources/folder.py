"""Reading a source folder as it is delivered: monthly trip files and lookup CSVs.

A trip file names its month, as in ``green_tripdata_2024-03.parquet``.  Column types
and extra columns may differ from file to file; what is read has the declared types.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans.fs import FileSystem
from tripstar.schemas import LANDING_PARTITIONS, TRIP_SOURCE
from tripstar.sources.landing import CSV_OPTIONS

_MONTH = re.compile(r"_(\d{4})-(\d{2})\.parquet$")


def read_months(spark: SparkSession, folder: str, months: list[tuple[int, int]]) -> DataFrame:
    """Trip records of the given months with the integer ``year`` and ``month`` of their file's name.

    Other files are not opened.  Files of one schema are read together.  A column
    that a file lacks, or a value that does not fit its type, is NULL.
    """
    alike: dict[str, list[str]] = defaultdict(list)
    for path in sorted(FileSystem(spark).list_files(folder, ".parquet")):
        named = _MONTH.search(path)
        if named and (int(named[1]), int(named[2])) in months:
            alike[spark.read.parquet(path).schema.json()].append(path)
    parts = []
    for text, paths in alike.items():
        schema = T.StructType.fromJson(json.loads(text))
        present = {name.lower() for name in schema.names}
        typed = [
            (F.col(f.name).try_cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in TRIP_SOURCE
        ]
        part_of_name = [
            F.regexp_extract("_metadata.file_name", _MONTH.pattern, i).cast("int").alias(f.name)
            for i, f in enumerate(LANDING_PARTITIONS, 1)
        ]
        parts.append(spark.read.schema(schema).parquet(*paths).select(*typed, *part_of_name))
    empty = spark.createDataFrame([], T.StructType(TRIP_SOURCE.fields + LANDING_PARTITIONS.fields))
    return reduce(DataFrame.union, parts) if parts else empty


def read_lookup(spark: SparkSession, folder: str, prefix: str, schema: T.StructType, landing: str) -> DataFrame | None:
    """Rows of the CSV files whose names start with ``prefix``, all text; None if there is no such file.

    Columns are taken by the names in each file's header.  ``file_name`` is where
    the file is to land: its own name below ``landing``.
    """
    parts = []
    for path in sorted(FileSystem(spark).list_files(folder, ".csv")):
        name = path.rsplit("/", 1)[1]
        if name.startswith(prefix):
            rows = spark.read.options(**CSV_OPTIONS).csv(path).select(*schema.names)
            parts.append(rows.withColumn("file_name", F.lit(f"{landing}/{name}")))
    return reduce(DataFrame.union, parts) if parts else None
