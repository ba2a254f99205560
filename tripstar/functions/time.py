"""Wall-clock time helpers that do not depend on the session time zone.

Trip times arrive as wall-clock values without a zone.  They are stored as
instants whose UTC rendering is that wall clock, so durations are plain
wall-clock differences (no hour gained or lost at a clock change) and content
keys print the same text whatever time zone the session uses.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_to_instant(c: Column, dtype: T.DataType) -> Column:
    """A wall-clock value as the instant that shows the same clock in UTC."""
    if isinstance(dtype, T.TimestampType):
        return c
    if not isinstance(dtype, T.TimestampNTZType):
        c = c.try_cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_as_utc_text(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss[.fraction] of an instant's UTC wall clock.

    The fraction is printed without trailing zeros and left out when the
    time is a whole second, which is how Spark prints timestamps.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch()).cast("string")


def utc_year(c: Column) -> Column:
    """Calendar year of an instant's UTC wall clock."""
    return F.year(F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch()))


def utc_month(c: Column) -> Column:
    """Calendar month of an instant's UTC wall clock."""
    return F.month(F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch()))


def utc_wall_clock(c: Column) -> Column:
    """An instant's UTC wall clock as a timestamp without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def utc_year_month(c: Column) -> Column:
    """yyyymm of an instant's UTC wall clock, as int."""
    return (utc_year(c) * 100 + utc_month(c)).cast("int")


def in_months(c: Column, months: list[int]) -> Column:
    """Whether an instant lies in one of the UTC months (yyyymm), as ranges that Parquet statistics can skip by."""
    ranges: list[list[int]] = []  # of months counted from year 0, the end excluded
    for at in sorted({m // 100 * 12 + m % 100 - 1 for m in months}):
        if ranges and ranges[-1][1] == at:
            ranges[-1][1] += 1
        else:
            ranges.append([at, at + 1])
    first = lambda at: datetime(at // 12, at % 12 + 1, 1) if at < 120_000 else datetime.max
    start = lambda at: F.timestamp_micros(F.lit((first(at) - datetime(1970, 1, 1)) // timedelta(microseconds=1)))
    return reduce(or_, [(c >= start(a)) & (c < start(b)) for a, b in ranges], F.lit(False))
