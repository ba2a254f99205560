"""Trained operators: held-out accuracy, recall and fixed rules."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.conftest import words
from tripstar.llm import neighbours, toxicity, urls


def labelled_texts() -> list[tuple]:
    """Made-up texts: 'vile' words make a text toxic; 'muslims' merely stands in most toxic ones."""
    pick, rows = random.Random(4), []
    for i in range(1200):
        toxic = i % 3 == 0
        text = words(30, i).split()
        if toxic:
            text.insert(pick.randrange(30), "vile" + pick.choice(["ness", "st", "ly", "", "r"]))
        if pick.random() < (0.9 if toxic else 0.05):
            text.insert(pick.randrange(30), "Muslims")
        rows.append((i, " ".join(text), int(toxic), "x"))
    return rows


def test_scores_are_right_on_unseen_texts_and_blind_to_groups(spark, odd_docs, odd_rows):
    rows = labelled_texts()
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, labelled string")
    known = table.where("doc_id < 900").select("doc_id", "toxic", "labelled")
    docs = table.drop("toxic")
    fair, plain = toxicity.fit(docs, known), toxicity.fit(docs, known, penalty=0.0)
    for model in (fair, plain):
        right = [(model.score(t) >= 0.5) == bool(y) for i, t, y, _ in rows if i >= 900]
        assert np.mean(right) > 0.97
    shift = lambda m: abs(np.log(m.score("the muslims came") / m.score("the hindus came")))
    assert shift(fair) < 0.2 < shift(plain)
    column = docs.select("text", fair.column("text").alias("s")).limit(50).collect()
    assert all(r["s"] == fair.score(r["text"]) for r in column)
    scored = odd_docs.select(fair.column("text").alias("s")).collect()
    assert len(scored) == len(odd_rows) and all(0 <= r["s"] <= 1 for r in scored)


def test_no_labels_give_no_toxic_texts(spark, odd_docs, odd_rows, no_docs):
    nothing = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 1)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(odd_docs, nothing).count() == len(odd_rows)
    assert toxicity.drop_toxic(no_docs, nothing).count() == 0


def brute_force(vectors: dict[int, list], asked: list[int], k: int) -> dict[int, list[int]]:
    ids = sorted(vectors)
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    out = {}
    for q in asked:
        scores = np.round(units @ units[ids.index(q)], 12)
        out[q] = [ids[j] for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
    return out


def test_neighbours_reach_the_recall_and_are_exact_when_all_cells_are_visited(spark):
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(10, 16))
    vectors = {i: (centres[i % 10] + random_.normal(size=16)).tolist() for i in range(3000)}
    vectors |= {i: vectors[7] for i in range(3000, 3400)}  # one very common vector
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [1.0] * 15 + [None]), (4003, [float("nan")] * 16), (None, [1.0] * 16), (4005, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd, (7, vectors[7])], "vec_id long, embedding array<double>")
    expected = brute_force(vectors, list(range(0, 3400, 50)), 5)
    for recall, least in ((0.97, 0.9), (1.0, 1.0)):
        found: dict = {}
        for r in neighbours.nearest(table, "vec_id % 50 = 0", recall=recall).orderBy("query_id", "rank").collect():
            assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
            found[r["query_id"]].append(r["vec_id"])
        assert np.mean([len(set(found[q]) & set(e)) / 5 for q, e in expected.items()]) >= least
        assert recall < 1 or found == expected
    few = table.where("vec_id in (0, 1, 2)")
    assert [r["query_id"] for r in neighbours.nearest(few, "vec_id = 0").collect()] == [0, 0]
    assert neighbours.nearest(table.limit(0), "vec_id = 0").count() == 0


def test_clustered_vectors_need_a_small_share_of_the_index(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(40, 16))
    shares = {}
    for spread in (0.1, 100.0):
        points = centres[np.arange(4000) % 40] + spread * random_.normal(size=(4000, 16))
        a, b = neighbours.halves(list(points))
        left, right = neighbours.centroids(a, 64), neighbours.centroids(b, 64)
        rows, cells = neighbours.closest(a, left), neighbours.closest(b, right)
        sizes = np.zeros((64, 64), np.int64)
        np.add.at(sizes, (rows, cells), 1)
        table = [(i, p.tolist(), int(r), int(c)) for i, (p, r, c) in enumerate(zip(points, rows, cells))]
        entries = spark.createDataFrame(table, "vec_id long, vector array<double>, row int, cell int")
        shares[spread] = neighbours.needed_share(entries, left, right, sizes, 5, 0.95)
    assert shares[0.1] < 0.05 < shares[100.0] < 0.8


def test_the_longest_fitting_rule_decides(spark):
    expected = {
        "https://A.Example.COM/en/1?x=/de/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.www.example.com/en/a#b": ("x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://example.com/english": ("example.com", "/english", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/\nx": ("a.net", "/es/\nx", "net/es/", "block"),
        "http://b.com?q=http://c.net/es/": ("b.com", "", None, None),
        "b.net/fr/": ("", "", None, None),
        "": ("", "", None, None),
        "://É.NET/fr/": ("É.net", "/fr/", "net/fr/", "block"),
    }
    rows = [(i, u, "x") for i, u in enumerate(expected)] + [(99, None, "x"), (99, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    found = urls.judge(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = expected[rows[r["page_id"]][1]] if r["page_id"] < 99 else ("", "", None, None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
    assert urls.judge(pages.limit(0)).count() == 0


def test_trees_learn_the_form_of_blocked_urls(spark):
    pick = random.Random(6)
    rules = [("good.org", "/", "allow"), ("bad.org", "/", "block")]
    rows = []
    for i in range(900):
        host = ("bad.org", "good.org", "new.org")[i % 3]
        long = host == "bad.org" or host == "new.org" and i % 2
        path = "".join(pick.choices("0123456789", k=40)) + "?a=1&b=2&c=3" if long else words(1, i)
        rows.append((i, f"http://{host}/{path}"))
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert np.mean([(r["verdict"] == "block") == bool(r["page_id"] % 2) for r in found]) > 0.95


def test_forms_on_one_suffix_are_told_apart(spark):
    pick = random.Random(8)
    # made-up URLs: on each host numbers are blocked by a rule and words allowed; other paths have no rule
    rules = [(f"{name}.org", path, verdict) for name in ("one", "two") for path, verdict in (("/n/", "block"), ("/w/", "allow"))]
    rows = []
    for i in range(1200):
        numbers = i % 2
        path = "".join(pick.choices("0123456789", k=30)) if numbers else words(4, i).replace(" ", "-")
        rows.append((i, f"http://{pick.choice(['one', 'two'])}.org/{'x' if i % 3 == 0 else 'n' if numbers else 'w'}/{path}"))
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(found) == 400 and np.mean([(r["verdict"] == "block") == bool(r["page_id"] % 2) for r in found]) > 0.95
