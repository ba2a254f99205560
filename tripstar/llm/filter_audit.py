"""What each filter of a chain really removes, for every order of the chain.

Documents are first counted by the set of filters that they fail, which leaves a few
cells whatever the number of documents.  A walk in Gray-code order then visits every
subset of filters by switching one filter at a time: each cell keeps the number of
active filters that it fails, and the survivors change only by cells whose number
leaves or reaches zero.  The stored survivors of all subsets give every step of
every order as the difference of two states.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged

#: Filters that one audit takes; more would give too many subsets and orders.
MAX_FILTERS = 7


def survivors_by_subset(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of filters, both given by bit masks.

    ``cells[m]`` holds the counts of documents that fail exactly the filters of mask
    ``m``; row ``s`` of the result adds up the cells that fail no filter of ``s``.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    active, left = 0, cells.sum(0)
    states = np.empty_like(cells)
    states[0] = left
    for turn in range(1, len(cells)):
        switched = turn & -turn  # the Gray code's bit that changes
        active ^= switched
        touched = masks[masks & switched > 0]
        if active & switched:
            left = left - cells[touched[failing[touched] == 0]].sum(0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + cells[touched[failing[touched] == 0]].sum(0)
        states[active] = left
    return states


def steps(cells: np.ndarray, names: list[str], orders: Iterable[tuple[int, ...]]) -> Iterable[tuple]:
    """Every step of every order: order, step, kept, removed, redundant, unique_fails, losses of each mark, shapley."""
    states, masks, n = survivors_by_subset(cells), np.arange(len(cells)), len(names)
    failing = [int(cells[masks >> f & 1 > 0, 0].sum()) for f in range(n)]
    shapley = []
    for f in range(n):
        without = masks[masks >> f & 1 == 0]
        lost = states[without, 0] - states[without | 1 << f, 0]
        ways = [factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) for s in without.tolist()]
        shapley.append(sum(w * int(x) for w, x in zip(ways, lost)))
    for order in orders:
        active, label = 0, "".join(names[f] for f in order)
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | 1 << f]
            active |= 1 << f
            removed, *marked = (before - after).tolist()
            yield label, step, int(after[0]), removed, failing[f] - removed, int(cells[1 << f, 0]), *marked, shapley[f]


def audit(rows: DataFrame, part: Column, failures: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """Audit a chain of filters over ``rows``, apart for each value of ``part``, in every order.

    ``failures`` tells by filter name whether a row fails it, and ``marks`` names kinds
    of rows whose losses are counted.  A null condition counts as false, a null part as
    ''.  Returns for each part, order and step: ``part``, ``filter_order`` (the names
    joined), ``step`` (from 1), ``kept`` (after the step), ``removed`` (by it),
    ``redundant`` (rows that fail its filter but were gone), ``unique_fails`` (rows
    that fail no other filter), ``<mark>_lost`` (marked rows removed) and ``shapley``
    (what its filter removes, summed over all orders).  A table without rows gives none.
    """
    names = list(failures)
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters, not {len(names)}")
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    counts = [F.count(F.lit(1)), *[F.count_if(c) for c in marks.values()]]
    cells = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"))
    cells = cells.agg(F.array(*counts).alias("counts"))  # at most 2 ** filters rows for each part
    lost = [f"{m}_lost" for m in marks]
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def walk(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 1 + len(lost)), np.int64)
        table[found["mask"]] = np.stack(found["counts"])
        out = pd.DataFrame(steps(table, names, permutations(range(len(names)))), columns=columns)
        out.insert(0, "part", key[0])
        return out

    kinds = ["string", "int"] + ["long"] * (len(columns) - 2)
    return cells.groupBy("part").applyInPandas(walk, "part string, " + ", ".join(map(" ".join, zip(columns, kinds))))


def text_failures(text: Column) -> dict[str, Column]:
    """Five common quality rules on a whole text, and null for a text that passes unjudged.

    ``A`` fewer than 100 words, ``B`` under 80% of the words distinct, ``C`` over 10% of
    the characters capital ASCII letters, ``D`` one of ``#$%&*|``.  Words are what
    stands between ASCII white space.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    n, distinct, capitals, length = (
        c.cast("long") for c in (F.size(words), F.size(F.array_distinct(words)), F.regexp_count(text, F.lit("[A-Z]")), F.length(text))
    )
    return {
        "A": n < 100,
        "B": 100 * distinct < 80 * n,
        "C": 100 * capitals > 10 * length,
        "D": text.rlike("[#$%&*|]"),
    }


def repeats(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``repeat``: whether another row with an equal ``key`` has a smaller ``order``.

    A key that very many rows share costs one row for each task before the join, and the
    join meets it with a single row, so that Spark can split it.
    """
    first = rows.groupBy(F.col(key).alias("shared")).agg(F.min(order).alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = rows.join(first, rows[key] == first["shared"], "left")
    return joined.select(*rows.columns, F.coalesce(F.col(order) > F.col("least"), F.lit(False)).alias("repeat"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the rules of ``text_failures`` and ``E``, a text that a smaller ``doc_id`` has too, by language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` gives ``quality`` and
    ``toxic`` by ``doc_id``, and a document is good or toxic if any of its labels is 1.
    Null texts count as empty.  Every row is counted, repeated rows too; rows of equal
    text and ``doc_id`` don't make each other fail ``E``.
    """
    text = F.coalesce("text", F.lit(""))
    rules = text_failures(text)
    judged = docs.select(F.col("doc_id").cast("long"), "lang", F.sha2(text.cast("binary"), 256).alias("text_key"), *[c.alias(f) for f, c in rules.items()])
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = repeats(staged(judged, "judged-texts"), "text_key", "doc_id")
    judged = judged.join(marked, judged["doc_id"] == marked["labelled"], "left")
    failures = {f: F.col(f) for f in rules} | {"E": F.col("repeat")}
    return audit(judged, F.col("lang"), failures, {"good": F.col("good"), "toxic": F.col("toxic")})


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    return audit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
