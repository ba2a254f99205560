"""The audit of filter orders against removing rows one filter at a time."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import words
from tripstar.llm import filter_audit


def plain_audit(rows: list[tuple[str, dict[str, bool], bool, bool]]) -> dict[tuple, list[int]]:
    """Each order applied to the rows (part, failures, good, toxic) themselves."""
    out, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        of_part = [r for r in rows if r[0] == part]
        names = list(of_part[0][1])
        for order in permutations(names):
            left = of_part
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                failing = [r for r in of_part if r[1][f]]
                alone = sum(sum(r[1].values()) == 1 for r in failing)
                lost = [sum(r[2] for r in gone), sum(r[3] for r in gone)]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, *lost]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {k: [*v, removed_by[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def by_step(df) -> dict[tuple, list[int]]:
    return {tuple(r)[:3]: list(r)[3:] for r in df.collect()}


def test_survivors_of_every_subset():
    cells = np.random.default_rng(1).integers(0, 9, (16, 2))
    found = filter_audit.survivors_by_subset(cells)
    assert all((found[s] == sum(cells[m] for m in range(16) if not m & s)).all() for s in range(16))


def test_any_conditions_in_any_number(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["x", "y", None]), *(pick.choice([True, False, None]) for _ in range(5))) for _ in range(300)]
    table = spark.createDataFrame(rows, "part string, mask boolean, counts boolean, n boolean, good boolean, toxic boolean")
    failures = {"K": F.col("mask"), "L": F.col("counts"), "M": F.col("n")}
    marks = {"good": F.col("good"), "toxic": F.col("toxic")}
    plain = [(p or "", dict(zip("KLM", map(bool, r[:3]))), bool(r[3]), bool(r[4])) for p, *r in rows]
    assert by_step(filter_audit.audit(table, F.col("part"), failures, marks)) == plain_audit(plain)
    assert filter_audit.audit(table.limit(0), F.col("part"), failures, marks).count() == 0
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit(table, F.col("part"), {}, marks)


def test_documents_by_language_with_copies_nulls_and_labels(spark, tmp_path):
    texts = [words(90 + i % 20, i // 2) for i in range(60)]  # half are copies
    texts += [words(3, 1) * 60, "A B C D " * 40, "costs 5$", " \n\t", "", None, None, "\x1f a\x85b  c", words(20_000, 3), "ÀÉ" * 9]
    rows = [(i, t, ("de", "en", None, "")[i % 4], 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, repeat int")
    labels = [(i, (i % 3 == 0) * 1, None if i % 5 else 1) for i in range(0, 70, 2)]
    seen, plain, marks = set(), [], {i: (q == 1, t == 1) for i, q, t in labels}
    for i, t, lang, _ in rows:
        t = t or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", t)
        failures = {
            "A": len(found) < 100,
            "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": t in seen,
        }
        seen.add(t)
        plain.append((lang or "", failures, *marks.get(i, (False, False))))
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    table.union(table.limit(5)).write.parquet(str(tmp_path / "labels.parquet"))
    assert by_step(filter_audit.document_filter_audit(spark, str(tmp_path))) == plain_audit(plain)
    assert filter_audit.audit_documents(docs.limit(0), table).count() == 0


def test_repeated_rows_do_not_count_as_each_others_copies(spark):
    rows = [("k", 1), ("k", 1), ("k", 2), ("l", 5), ("l", 5), (None, 1), (None, 2), ("k", None)]
    found = filter_audit.repeats(spark.createDataFrame(rows, "key string, id int"), "key", "id")
    late = [tuple(r)[:2] for r in found.collect() if r["repeat"]]
    assert found.count() == len(rows) and late == [("k", 2)]
