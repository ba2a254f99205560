"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, row string"


def words(n: int, seed: int) -> str:
    """Invented prose; the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies, near copies, ties, repeated rows, nulls, empty and long texts, and a column named like internals."""
    rows = [(i, words(60 + i % 7, i), f"s{i % 3}", "x") for i in range(40)]
    rows += [(100 + i, words(400, 7) + f" {i}", "s0", None) for i in range(30)]  # near copies
    rows += [(200 + i, words(50, 3).replace(" ", "  " if i % 2 else "\n"), "s0", "x") for i in range(20)]
    rows += [(300, None, None, None), (301, "", "s1", ""), (302, " \n\t", "s1", ""), (303, "one", None, "x")]
    rows += [(None, words(80, 99), "s2", "x"), (None, None, None, None), (5, words(60 + 5, 5), "s2", "x")]
    rows += [(304, words(30_000, 11), "s1", "x"), (305, "Éa ÉA İx \x1d b\x85c ＡＢ", "s1", "x")]
    return rows + rows[:3]


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCS).repartition(5)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
