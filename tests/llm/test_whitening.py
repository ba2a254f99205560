"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from tripstar.llm import whitening

random_ = np.random.default_rng(4)
turned = np.linalg.qr(random_.normal(size=(30, 30)))[0]
MATRICES = {
    "one": np.array([[2.0]]),
    "random": np.triu(random_.normal(size=(40, 40)) + 3 * np.eye(40)),
    "equal values": 3 * np.eye(9),
    "two values": np.diag([5.0] * 15 + [1.0] * 15) @ turned,
    "close values": np.diag([5 + 1e-9 * i for i in range(15)] + [1.0] * 15) @ turned,
    "low rank": random_.normal(size=(12, 3)) @ random_.normal(size=(3, 12)),
    "graded": np.diag(10.0 ** -np.arange(12)) + np.diag(10.0 ** -np.arange(11) / 2, 1),
    "zero": np.zeros((4, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_values_and_directions(name):
    matrix = MATRICES[name]
    values, directions = whitening.principal_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (expected > 1e-25 * expected[0]).sum()
    assert np.allclose(values, expected[: len(values)], rtol=1e-9, atol=0)
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ directions, directions * values, atol=1e-12 * max(expected[0], 1))


def test_small_singular_values_keep_their_digits():
    diagonal, upper = 10.0 ** -np.arange(0.0, 24, 3), 10.0 ** -np.arange(1.0, 22, 3)
    values = whitening.squared_singular_values(diagonal, upper)
    assert np.isclose(np.prod(np.sqrt(values) * 1e10), np.prod(diagonal * 1e10), rtol=1e-13)  # the determinant


VECTORS = "vec_id long, embedding array<float>, whitened string"


def made_up_vectors() -> list[tuple]:
    spread = np.linspace(3, 0.2, 12)
    good = [(i, (random_.normal(size=12) * spread + 1).tolist(), "x") for i in range(700)]
    good += good[:3] + [(None, good[5][1], None), (900, [50.0] * 12, "x")]
    gap = [0.0] * 11
    odd = [(901, None, "x"), (902, [*gap, None], "x"), (903, [*gap, float("nan")], "x"), (904, [*gap, float("-inf")], "x"), (905, [], "x"), (906, [1.0], "x")]
    return good + odd


def test_whole_table_is_whitened(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "_FACTORS", 3)  # more partitions than that are reduced in turns
    rows = made_up_vectors()
    spark.createDataFrame(rows, VECTORS).repartition(10).write.parquet(str(tmp_path / "embeddings.parquet"))
    used = [(i, v) for i, v, _ in rows if v and len(v) == 12 and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in used], np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    expected = np.abs(centred @ directions / np.sqrt(values))
    wanted = sorted((int(d), *w) for d, w in zip(((n * x - sums) ** 2).sum(1), np.round(expected, 8)))
    found: dict = {}
    table = whitening.embedding_components(spark, str(tmp_path)).collect()
    for at, r in enumerate(sorted(table, key=lambda r: (r["vec_id"] or -1, r["deviation"], r["component"]))):
        found.setdefault((r["vec_id"], r["deviation"], r["component"]), []).append(round(abs(r["whitened"]), 8))
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert np.isclose(r["explained"], values[r["component"] - 1] / (centred**2).sum() * n, rtol=1e-9)
    assert len(table) == 8 * n
    got = sorted((d, *[found[i, d, c][k] for c in range(1, 9)]) for i, d, c in found if c == 1 for k in range(len(found[i, d, 1])))
    assert np.allclose(np.array(got, float), np.array(wanted, float), atol=1e-7)


def test_tables_without_spread_or_vectors(spark, tmp_path):
    rows = spark.createDataFrame(made_up_vectors(), VECTORS)
    whitened, fitted = whitening.whiten(rows, components=20)
    assert whitened.columns == [*rows.columns, "whitened_1"] and len(fitted.variances) == 12
    assert whitening.identity_error(whitened, "whitened_1", 12) < 1e-9
    same, fitted = whitening.whiten(rows.where("vec_id = 900"))
    assert [r["whitened_1"] for r in same.collect()] == [[]] and len(fitted.variances) == 0
    nothing, fitted = whitening.whiten(rows.where("vec_id = 901"))
    assert fitted is None and nothing.isEmpty()
    rows.limit(0).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.embedding_components(spark, str(tmp_path)).isEmpty()


def test_deviations_are_exact_or_null():
    assert whitening._exact_deviation(np.array([3, 1 << 40]), 1, [1, 1 << 40]) == 4
    assert whitening._exact_deviation(np.array([1 << 62]), 5, [0]) is None
