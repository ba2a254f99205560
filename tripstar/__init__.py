"""tripstar: an incremental taxi-trip star schema built on stock Apache Spark.

Raw monthly trip files and three lookup CSVs are landed once, loaded into
append-only bronze tables, typed, keyed, validated and fenced for outliers in
silver, and merged into a gold star schema (one trip fact, zone, payment and
trip-type dimensions) that answers the business reports in
``tripstar.operators.reports``.

Layout:

* ``functions``  column expressions (casts, content keys, rules, measures)
* ``operators``  DataFrame -> DataFrame building blocks (quartiles, fences,
  merges, surrogate keys, star joins, reports, diagnostics)
* ``sources``    control table, landing copies and file-once bronze loads
* ``streaming``  run-once file streams that remember which files they loaded
* ``plans``      Parquet table storage and the composed refresh flows
"""

__version__ = "0.1.0"
