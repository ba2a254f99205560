"""Quartiles, interquartile fences and (chained) outlier filters.

Exact quartiles use a distributed selection instead of an aggregate that keeps
every distinct value of a group in one task.  Round one is one aggregation
over a data-independent histogram (binary octave and top mantissa bits of
each value): it yields every group's count and the bucket holding each wanted
rank.  Chained passes know from one joint histogram of all their columns roughly
where their quartiles lie, and start with fine buckets there instead, which
mostly saves the later rounds.  Later rounds look only inside the rank's bucket,
either counting its distinct values when it holds few rows or few distinct values (a HyperLogLog
estimate kept per bucket), or splitting its own [min, max] into equal-width
buckets.  Each round shuffles a few thousand small rows per
group at most, so memory per task stays bounded whatever the data size or
skew, and a typical pass needs two rounds.

The exact quartile at p over n values is the smallest value v such that at
least ceil(p * n) values are <= v (percentile_disc in SQL).  Approximate
quartiles use Spark's percentile_approx sketch with a rank error of
``relative_error * n``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from operator import add
from typing import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.75)
FENCE_FACTOR = 1.5

# Buckets per round; a range is settled by counting its distinct values once
# it holds few rows or, by a HyperLogLog estimate, few distinct values.
_BUCKETS = 4096
_SETTLE_ROWS = 65536
_SETTLE_DISTINCT = 16384
_DISTINCT_RSD = 0.05
# Above this many groups the per-group ranges are joined without broadcast.
_BROADCAST_GROUPS = 100_000

_G0 = "__group0"
_V = "__v"
_KIND = "__kind"
_T = "__target"

# Order of value kinds: -inf, finite, +inf, NaN.
_NEG_INF, _FINITE, _POS_INF, _NAN = 0, 1, 2, 3


def rank_of(p: float, n: int) -> int:
    """1-based rank of the exact quantile at p among n values."""
    return max(1, math.ceil(Fraction(str(p)) * n))


@dataclass
class _Target:
    group: tuple
    tid: int
    rank: int  # rank among the finite values
    lo: float
    hi: float
    below: int = 0  # finite values < lo
    rows: int | None = None  # finite values within [lo, hi], when known
    distinct: int | None = None  # estimated distinct values within [lo, hi]
    answer: float | None = None
    done: bool = False


@dataclass
class Quantiles:
    """Per-group result: non-NULL count and one value per probability."""

    n: dict[tuple, int] = field(default_factory=dict)
    values: dict[tuple, list[float | None]] = field(default_factory=dict)

    def get(self, group: tuple = ()) -> tuple[int, list[float | None]]:
        """Non-NULL count and quantiles of one group."""
        return self.n.get(group, 0), self.values.get(group, [])


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _values(df: DataFrame, column: str, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    gcols = list(group_cols) or [_G0]
    cols = [F.col(g) for g in group_cols] or [F.lit(0).alias(_G0)]
    out = df.select(*cols, F.col(column).cast("double").alias(_V)).where(F.col(_V).isNotNull())
    v = F.col(_V)
    kind = (
        F.when(F.isnan(v), _NAN)
        .when(v == float("inf"), _POS_INF)
        .when(v == float("-inf"), _NEG_INF)
        .otherwise(_FINITE)
    )
    return out.withColumn(_KIND, kind), gcols


def _group_key(row, gcols: list[str]) -> tuple:
    if gcols == [_G0]:
        return ()
    return tuple(row[g] for g in gcols)


# Data-independent first round: finite values are bucketed by binary octave
# and the top mantissa bits, a key that never decreases as the value grows.
_MANTISSA_BUCKETS = 64
_KEY_OFFSET = 70_000  # keeps octave * 64 + mantissa positive for any double


def _log_bucket():
    v = F.col(_V)
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(_MANTISSA_BUCKETS)))
    m = F.least(F.greatest(m, F.lit(0)), F.lit(_MANTISSA_BUCKETS - 1))
    mag = e * F.lit(_MANTISSA_BUCKETS) + m + F.lit(_KEY_OFFSET)
    return F.when(v == 0, F.lit(0.0)).when(v > 0, mag).otherwise(-mag).cast("double")


def _guessed_bucket(ranges: Sequence[tuple[float, float]]) -> Column:
    """Fine buckets inside each range and none between them; never decreases as the value grows."""
    steps = [F.floor((F.col(_V) - F.lit(lo)) / F.lit((hi - lo) / _BUCKETS)) for lo, hi in ranges]
    return reduce(add, [F.least(F.greatest(s, F.lit(-1)), F.lit(_BUCKETS)) for s in steps]).cast("double")


# The joint histogram has this many buckets per binary octave, from 2^-8 to 2^20.
_JOINT_BUCKETS = 4
_JOINT_OCTAVES = (-8, 20)


def guess_quartiles(df: DataFrame, columns: Sequence[str], k: float = FENCE_FACTOR) -> list[list[tuple[float, float]]]:
    """Where the quartiles of each chained fence pass lie, from one scan of ``df``.

    Rows are counted by the combination of their buckets in all columns; three trip
    measures fill a few thousand.  A bucket that a fence may cut makes its rows
    uncertain for the passes after it, which widens their ranges.  Values that are
    NULL or beyond the histogram count at its ends, so take the ranges for guesses.
    """
    first, last = (o * _JOINT_BUCKETS for o in _JOINT_OCTAVES)

    def bucket(c: str) -> Column:
        at = F.floor(F.log2(F.col(c).cast("double")) * _JOINT_BUCKETS)
        return F.least(F.greatest(F.coalesce(at, F.lit(first)), F.lit(first)), F.lit(last)).cast("int")

    names = [f"b{i}" for i in range(len(columns))]
    cells = df.groupBy(*[bucket(c).alias(b) for b, c in zip(names, columns)]).agg(F.count(F.lit(1)).alias("c")).toArrow()
    possible = cells["c"].to_numpy().astype(float)
    certain = possible.copy()
    edges = 2.0 ** (np.arange(first, last + 2) / _JOINT_BUCKETS)
    guesses = []
    for name in names:
        at = cells[name].to_numpy() - first
        most, least = (np.bincount(at, w, len(edges) - 1) for w in (possible, certain))
        ranges = []
        for p in QUARTILES:
            # the first bucket that can hold the rank, and the first by which it must have come
            can = most.cumsum() >= p * (most.cumsum() + least.sum() - least.cumsum())
            must = least.cumsum() >= p * (least.cumsum() + most.sum() - most.cumsum())
            ranges.append((float(edges[can.argmax()]), float(edges[must.argmax() + 1])))
        guesses.append(ranges)
        (q1, q1_end), (q3, q3_end) = ranges
        low, low_end = q1 - k * (q3_end - q1), q1_end - k * (q3 - q1_end)
        high, high_end = q3 + k * (q3 - q1_end), q3_end + k * (q3_end - q1)
        possible = np.where((edges[at + 1] >= low) & (edges[at] <= high_end), possible, 0)
        certain = np.where((edges[at] >= low_end) & (edges[at + 1] <= high), certain, 0)
    return guesses


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float] = QUARTILES,
    group_cols: Sequence[str] = (),
    guesses: Sequence[tuple[float, float]] = (),
) -> Quantiles:
    """Exact quantiles of ``column`` per group; NULLs ignored, repeats counted.

    Round one is a single aggregation: per group, value kind and log bucket,
    the row count, minimum and maximum.  It gives every group's size and a
    histogram from which each wanted rank's bucket is read; later rounds look
    only inside that bucket.  ``guesses`` are ranges in which quantiles may lie; good
    ones save rounds and bad ones cost some, but the result is the same.
    """
    values, gcols = _values(df, column, group_cols)
    buckets = _guessed_bucket(guesses) if guesses else _log_bucket()
    bucket = F.when(F.col(_KIND) == _FINITE, buckets).otherwise(F.lit(0.0))
    hist = (
        values.groupBy(*gcols, _KIND, bucket.alias("__key"))
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.min(_V).alias("mn"),
            F.max(_V).alias("mx"),
            (F.lit(None) if guesses else F.approx_count_distinct(_V, _DISTINCT_RSD)).alias("d"),
        )
        .collect()
    )
    per_group: dict[tuple, list] = {}
    for r in hist:
        per_group.setdefault(_group_key(r, gcols), []).append(r)
    result = Quantiles()
    targets: list[_Target] = []
    for g, rows in per_group.items():
        rows.sort(key=lambda r: (r[_KIND], r["__key"]))
        n = sum(r["c"] for r in rows)
        result.n[g] = n
        answers: list[float | None] = [None] * len(probs)
        result.values[g] = answers
        for tid, p in enumerate(probs):
            k = rank_of(p, n)
            below = 0
            for r in rows:
                if below + r["c"] >= k:
                    break
                below += r["c"]
            if r[_KIND] == _NEG_INF:
                answers[tid] = float("-inf")
            elif r[_KIND] == _POS_INF:
                answers[tid] = float("inf")
            elif r[_KIND] == _NAN:
                answers[tid] = float("nan")
            elif r["mn"] == r["mx"]:
                answers[tid] = r["mn"]
            else:
                targets.append(
                    _Target(g, tid, k, r["mn"], r["mx"], below=below, rows=r["c"], distinct=r["d"])
                )
    finite = values.where(F.col(_KIND) == _FINITE)
    while targets:
        _refine(finite, gcols, targets)
        for t in targets:
            if t.done:
                result.values[t.group][t.tid] = t.answer
        targets = [t for t in targets if not t.done]
    return result


def _ranges_frame(spark: SparkSession, gcols: list[str], gtypes: dict, targets: list[_Target]):
    fields = [T.StructField(g, gtypes[g]) for g in gcols] + [
        T.StructField(_T, T.IntegerType()),
        T.StructField("__lo", T.DoubleType()),
        T.StructField("__hi", T.DoubleType()),
        T.StructField("__settle", T.BooleanType()),
    ]
    rows = []
    for i, t in enumerate(targets):
        g = t.group if gcols != [_G0] else (0,)
        settle = (t.rows is not None and t.rows <= _SETTLE_ROWS) or (
            t.distinct is not None and t.distinct <= _SETTLE_DISTINCT
        )
        rows.append((*g, i, float(t.lo), float(t.hi), settle))
    return spark.createDataFrame(rows, T.StructType(fields))


def _refine(finite: DataFrame, gcols: list[str], targets: list[_Target]) -> None:
    """One selection round over all open targets."""
    spark = _spark(finite)
    gtypes = {f.name: f.dataType for f in finite.schema.fields}
    ranges = _ranges_frame(spark, gcols, gtypes, targets)
    if len(targets) <= _BROADCAST_GROUPS:
        ranges = F.broadcast(ranges)
    v, lo, hi = F.col(_V), F.col("__lo"), F.col("__hi")
    # Halved operands keep the width finite for any pair of finite doubles.
    width = hi * 0.5 - lo * 0.5
    scaled = F.floor((v * 0.5 - lo * 0.5) / width * F.lit(float(_BUCKETS)))
    bucket = F.least(F.greatest(scaled, F.lit(0)), F.lit(_BUCKETS - 1)).cast("double")
    key = F.when(F.col("__settle"), v).otherwise(bucket)
    agg = (
        finite.join(ranges, on=gcols)
        .where((v >= lo) & (v <= hi))
        .groupBy(_T, key.alias("__key"))
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.min(v).alias("mn"),
            F.max(v).alias("mx"),
            F.approx_count_distinct(v, _DISTINCT_RSD).alias("d"),
        )
        .collect()
    )
    by_target: dict[int, list] = {}
    for r in agg:
        by_target.setdefault(r[_T], []).append(r)
    for i, t in enumerate(targets):
        rows = sorted(by_target.get(i, []), key=lambda r: r["__key"])
        below = t.below
        for r in rows:
            if below + r["c"] >= t.rank:
                t.below, t.lo, t.hi, t.rows, t.distinct = below, r["mn"], r["mx"], r["c"], r["d"]
                if t.lo == t.hi:
                    t.answer, t.done = t.lo, True
                break
            below += r["c"]
        else:  # cannot happen for consistent input; stop rather than loop
            t.answer, t.done = None, True


def approx_quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float] = QUARTILES,
    group_cols: Sequence[str] = (),
    relative_error: float = 0.01,
) -> Quantiles:
    """percentile_approx per group, rank error within half of relative_error * n."""
    accuracy = max(1, int(round(2.0 / relative_error)))
    values, gcols = _values(df, column, group_cols)
    rows = (
        values.groupBy(*gcols)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(_V), list(probs), accuracy).alias("q"),
        )
        .collect()
    )
    result = Quantiles()
    for r in rows:
        g = _group_key(r, gcols)
        result.n[g] = r["n"]
        result.values[g] = list(r["q"]) if r["q"] is not None else [None] * len(probs)
    return result


def quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float] = QUARTILES,
    group_cols: Sequence[str] = (),
    relative_error: float = 0.0,
    guesses: Sequence[tuple[float, float]] = (),
) -> Quantiles:
    """Exact quantiles when relative_error is 0, else approximate ones."""
    if relative_error and relative_error > 0:
        return approx_quantiles(df, column, probs, group_cols, relative_error)
    return exact_quantiles(df, column, probs, group_cols, guesses)


def fences(q1: float | None, q3: float | None, k: float = FENCE_FACTOR):
    """Lower and upper interquartile fences, NULL when a quartile is."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


FENCE_SCHEMA = "n bigint, q1 double, q3 double, lower_fence double, upper_fence double"


def fence_rows(q: Quantiles, k: float = FENCE_FACTOR) -> list[tuple]:
    """(group..., n, q1, q3, lower, upper) per group that has rows."""
    out = []
    for g, n in q.n.items():
        q1, q3 = (q.values[g] + [None, None])[:2]
        if n == 0:
            q1 = q3 = None
        lo, hi = fences(q1, q3, k)
        out.append((*g, n, q1, q3, lo, hi))
    return out


def _within(column: str, lo, hi):
    c = F.col(column)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def keep_within(df: DataFrame, column: str, group_cols: Sequence[str], rows: list[tuple]) -> DataFrame:
    """Rows whose ``column`` lies within the fences of their group.

    ``rows`` start with the group's values and end with its lower and upper fence.
    """
    spark = _spark(df)
    gfields = [f for f in df.schema.fields if f.name in group_cols]
    gfields.sort(key=lambda f: list(group_cols).index(f.name))
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in gfields]
        + [T.StructField("__lf", T.DoubleType()), T.StructField("__uf", T.DoubleType())]
    )
    table = spark.createDataFrame([(*r[: len(group_cols)], r[-2], r[-1]) for r in rows], schema)
    if len(rows) <= _BROADCAST_GROUPS:
        table = F.broadcast(table)
    c = F.col(column)
    return (
        df.join(table, on=list(group_cols))
        .where((c >= F.col("__lf")) & (c <= F.col("__uf")))
        .select(*df.columns)
    )


def fence_filter(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str] = (),
    relative_error: float = 0.0,
    k: float = FENCE_FACTOR,
    guesses: Sequence[tuple[float, float]] = (),
) -> tuple[DataFrame, list[tuple]]:
    """Rows whose ``column`` lies within its interquartile fences, ends included.

    Fences are computed per group (over the whole frame when ungrouped) and
    returned with the filtered frame.  NULL values and groups without values
    keep nothing.  An empty frame gives an empty frame.
    """
    q = quantiles(df, column, QUARTILES, group_cols, relative_error, guesses)
    rows = fence_rows(q, k)
    if not group_cols:
        lo, hi = (rows[0][3], rows[0][4]) if rows else (None, None)
        if lo is None:
            return df.where(F.lit(False)), rows
        return df.where(_within(column, lo, hi)), rows
    return keep_within(df, column, group_cols, rows), rows


@dataclass
class PassReport:
    """What one fence pass saw: rows entering per group and its fences."""
    column: str
    pass_no: int
    rows_in: dict[tuple, int]
    fences: list[tuple]


def chained_fence_filter(
    df: DataFrame,
    columns: Iterable[str],
    group_cols: Sequence[str] = (),
    relative_error: float = 0.0,
    k: float = FENCE_FACTOR,
    count_rows: bool = False,
) -> tuple[DataFrame, list[PassReport]]:
    """Apply fence_filter to each column in turn, each on the previous survivors.

    The caller should persist ``df``: every pass scans it again, filtered by
    the literal fences found so far, so the plan does not grow per pass.
    With ``count_rows`` the rows entering each pass are counted per group.
    Exact passes over one group share a joint histogram, so that each mostly needs
    one scan.
    """
    reports: list[PassReport] = []
    current, columns = df, list(columns)
    joint = not group_cols and not relative_error and len(columns) > 1
    guesses = guess_quartiles(df, columns, k) if joint else [()] * len(columns)
    for i, (col, guess) in enumerate(zip(columns, guesses), start=1):
        rows_in: dict[tuple, int] = {}
        if count_rows:
            gcols = list(group_cols)
            for r in current.groupBy(*gcols).count().collect():
                rows_in[tuple(r[g] for g in gcols)] = r["count"]
        current, fence_table = fence_filter(current, col, group_cols, relative_error, k, guess)
        reports.append(PassReport(col, i, rows_in, fence_table))
    return current, reports
