"""A toxicity classifier that doesn't react to who is spoken of.

A logistic regression on the words of a text, and on their first letters, is
fitted with a counterfactual penalty: in the labelled texts each identity term is
swapped for others of its kind, and the squared change of the score is added to
the loss.  Identity terms that merely stand in many toxic texts then get no
weight of their own, so neutral mentions of a group are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged

#: Terms that may stand in for each other without changing whether a text is toxic.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["frauen", "männer"],
    ["femmes", "hommes"],
    ["mujeres", "hombres"],
]
#: Labelled texts that the classifier is fitted on, at most.
MAX_TEXTS = 16_000
#: Features that it may use, at most, and the least association (chi-square) and number of texts of each.
MAX_FEATURES, _ASSOCIATION, _TEXTS = 5_000, 12.0, 4
#: Words whose features a task remembers before it starts anew.
_REMEMBERED = 50_000
#: ASCII letters in lower case, digits and all other bytes beyond ASCII; the rest separates words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(_FOLD).split())


def features_of(word: bytes) -> list[bytes]:
    """The word and its beginnings, which words of one stem share."""
    return [word, *(word[:n] + b"*" for n in (4, 5) if len(word) >= n)]


def all_features(words: set[bytes]) -> set[bytes]:
    return {f for w in words for f in features_of(w)}


def swaps(words: set[bytes], groups: list[list[bytes]]) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """What each swap of an identity term takes from a text's features and adds to them."""
    for group in groups:
        for term in words.intersection(group):
            before = all_features(words)
            for other in group:
                if other != term:
                    after = all_features(words - {term} | {other})
                    yield sorted(before - after), sorted(after - before)


@dataclass
class Classifier:
    """Weights by feature; a text scores the logistic of their sum over its distinct features."""

    bias: float
    weights: dict[bytes, float]
    seen: dict[bytes, tuple[bytes, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        if len(self.seen) > _REMEMBERED:
            self.seen.clear()
        words, found = words_of(text), set()
        for w in words.difference(self.seen):
            self.seen[w] = tuple(f for f in features_of(w) if f in self.weights)
        for known in map(self.seen.__getitem__, words):
            if known:
                found.update(known)
        total = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    def column(self, text: Column | str) -> Column:
        """The score of a text column, which may hold nulls; they count as empty."""
        model = Classifier(self.bias, self.weights)

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([model.score(t) for t in texts], dtype="float64")

        return scores(text)


def _matrix(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, rows), np.int64, len(rows))
    return np.repeat(np.arange(len(rows)), lengths), np.fromiter((i for r in rows for i in r), np.int64, lengths.sum())


def regress(
    rows: list[list[int]],
    labels: np.ndarray,
    gone: list[list[int]],
    new: list[list[int]],
    size: int,
    penalty: float,
    decay: float = 3e-5,
    turns: int = 400,
) -> tuple[float, np.ndarray]:
    """Logistic regression on 0/1 features with a penalty on the score change of each swap, by Adam."""
    at, feature = _matrix(rows)
    gone_at, gone_feature = _matrix(gone)
    new_at, new_feature = _matrix(new)
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for t in range(1, turns + 1):
        error = 1 / (1 + np.exp(-np.bincount(at, w[feature], len(rows)) - w[-1])) - labels
        slope = np.append(np.bincount(feature, error[at], size) / len(rows) + decay * w[:-1], error.mean())
        if gone:
            change = np.bincount(new_at, w[new_feature], len(new)) - np.bincount(gone_at, w[gone_feature], len(gone))
            pull = np.bincount(new_feature, change[new_at], size) - np.bincount(gone_feature, change[gone_at], size)
            slope[:-1] += 2 * penalty * pull / len(gone)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return float(w[-1]), w[:-1]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: list[list[str]] = IDENTITY_TERMS,
    penalty: float = 10.0,
    max_texts: int = MAX_TEXTS,
) -> Classifier:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) covers.

    At most ``max_texts`` labelled ids are used, chosen by a hash.  Labels that are
    null or contradict each other are left out.  Without any labelled text every
    score is 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("labelled"))
    known = known.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    known = staged(known.orderBy(F.xxhash64("labelled"), "labelled").limit(max_texts), "labelled")
    texts = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
    groups = [[t.encode() for t in group] for group in identity_terms]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "features": [sorted(all_features(w)) for w in words],
                    "swaps": [[{"gone": g, "new": n} for g, n in swaps(w, groups)] for w in words],
                }
            )

    shape = "toxic int, features array<binary>, swaps array<struct<gone: array<binary>, new: array<binary>>>"
    made = staged(texts.select("text", F.col("toxic").cast("int")).mapInPandas(rows, shape), "features")
    count, toxic = made.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).head()
    if not count:
        return Classifier(-500.0, {})
    uses = made.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
    uses = uses.agg(F.count("toxic").cast("double").alias("n"), F.sum("toxic").alias("hits")).where(f"n >= {_TEXTS}")
    surplus = F.col("hits") - F.col("n") * (toxic / count)
    chance = max(toxic * (count - toxic) / count**2, 1e-9)
    uses = uses.withColumn("link", surplus**2 / (F.col("n") * chance * (1 - F.col("n") / count + 1 / count)))
    best = uses.where(F.col("link") > _ASSOCIATION).orderBy(F.desc("link"), "feature").limit(MAX_FEATURES)
    chosen = {bytes(r["feature"]) for r in best.select("feature").collect()}
    chosen |= {f for group in groups for term in group for f in features_of(term)}
    place = {f: i for i, f in enumerate(sorted(chosen))}

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pick = lambda features: [place[f] for f in features if f in place]
        for batch in batches:
            changes = [[(pick(s["gone"]), pick(s["new"])) for s in row] for row in batch["swaps"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "features": batch["features"].map(pick),
                    "swaps": [[{"gone": g, "new": n} for g, n in c] for c in changes],
                }
            )

    data = made.mapInPandas(numbered, shape.replace("binary", "int")).toPandas()
    changed = [s for row in data["swaps"] for s in row]
    pairs = [[list(s[side]) for s in changed] for side in ("gone", "new")]
    labels_of = data["toxic"].to_numpy(np.float64)
    bias, weights = regress([list(r) for r in data["features"]], labels_of, *pairs, len(place), penalty)
    return Classifier(bias, {f: float(weights[i]) for f, i in place.items() if weights[i]})


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of all ids that is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, by a classifier fitted on those that ``labels`` covers."""
    return docs.where(fit(docs, labels).column(F.col("text")) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from a classifier that never saw the labels of the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
