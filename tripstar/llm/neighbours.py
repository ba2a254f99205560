"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by centroids of its
own.  Every pair of centroids is a cell of the index.  A query visits cells in
order of summed distance, taken from a heap, until they hold a certain share of all
vectors, and the entries of those cells are reranked by their exact cosine.  A few
pilot queries, compared with every vector, show which share finds the neighbours: a
small one where vectors form clusters, and about half where they are random.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged

#: Centroids of each half; the cells of one row of the index fit in the bits of a long.
CENTROIDS = 64
#: Centroids of the first half in large tables, at most.
MOST_ROWS = 256
#: Queries that are compared with every vector to learn how far the others must look.
PILOTS = 256
#: Vectors that the centroids are fitted on, at most.
FITTED = 20_000
#: Entries and queries that are compared in one call.
_ENTRIES, _QUERIES = 8192, 16384


def centroids(points: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced starting points."""
    points = np.unique(points, axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(turns):
        nearest = closest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        size = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def halves(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the vectors, scaled to length 1 as a whole."""
    units = np.stack(column).astype(np.float64)
    units /= np.sqrt((units**2).sum(1))[:, None]
    half = units.shape[1] // 2
    return units[:, :half], units[:, half:]


def needed_share(
    entries: DataFrame, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, k: int, recall: float
) -> float:
    """The share of all entries in whose cells pilot queries find ``recall`` of their ``k`` nearest.

    Every task keeps the best ``k`` entries for each pilot, so that the driver sees at
    most ``PILOTS`` times ``k`` rows.
    """
    pilots = entries.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(PILOTS).select("vec_id", "vector").toPandas()
    asked, ids = np.hstack(halves(pilots["vector"])), pilots["vec_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"pilot": [], "score": [], "row": [], "cell": []})
        for batch in filter(len, batches):
            scores = asked @ np.hstack(halves(batch["vector"])).T
            scores[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            near = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
            pilot = np.repeat(np.arange(len(ids)), near.shape[1])
            at = near.ravel()
            found = batch[["row", "cell"]].iloc[at].assign(pilot=pilot, score=scores[pilot, at])
            best = pd.concat([best, found[found["score"] > -np.inf]])
            best = best.sort_values("score", ascending=False).groupby("pilot").head(k)
        yield best

    found = entries.mapInPandas(compare, "pilot int, score double, row int, cell int")
    order = Window.partitionBy("pilot").orderBy(F.desc("score"), "row", "cell")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()
    shares = []
    for pilot, cells in found.groupby("pilot"):
        a, b = halves([pilots["vector"][pilot]])
        away = (((left - a) ** 2).sum(1)[:, None] + ((right - b) ** 2).sum(1)).ravel()
        by_distance = np.argsort(away, kind="stable")
        held = np.empty(len(away))
        held[by_distance] = sizes.ravel()[by_distance].cumsum()
        shares += held[cells["row"] * len(right) + cells["cell"]].tolist()
    return float(np.quantile(shares, recall, method="higher")) / sizes.sum() if shares else 1.0


def cells_to_visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> dict[int, int]:
    """Cells in order of summed distance until they hold ``wanted`` entries: a bit mask for each row visited."""
    rows, columns = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    visited: dict[int, int] = {}
    heap, held = [(left[rows[0]] + right[columns[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        row, column = int(rows[i]), int(columns[j])
        if sizes[row, column]:
            visited[row] = visited.get(row, 0) | 1 << column
            held += int(sizes[row, column])
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[row] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[column], i + 1, 0))
    return visited


def _nearest_in_block(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries for each query, by exact cosine, ties to the smaller id."""
    found = []
    if len(queries) and len(entries):
        ids, cell = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        vectors = np.stack(entries["vector"]).astype(np.float64)
        norms = np.sqrt((vectors**2).sum(1))
        for at in range(0, len(queries), 256):
            part = queries.iloc[at : at + 256]
            wanted = np.stack(part["vector"]).astype(np.float64)
            scores = wanted @ (vectors / norms[:, None]).T
            visited = part["visited"].to_numpy()[:, None] >> cell & 1
            scores[(visited == 0) | (part["query_id"].to_numpy()[:, None] == ids)] = -np.inf
            least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
            for i, q in enumerate(part["query_id"].to_numpy()):
                length = np.sqrt((wanted[i] ** 2).sum())
                near = np.flatnonzero((scores[i] >= least[i] - 1e-9 * length) & (scores[i] > -np.inf))
                exact = (vectors[near] * wanted[i]).sum(1) / (norms[near] * length)
                for j in np.lexsort((ids[near], -exact))[:k]:
                    found.append((q, ids[near[j]], exact[j]))
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    )


def nearest(vectors: DataFrame, queries: str, k: int = 5, recall: float = 0.97) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that fulfils ``queries``, its ``k`` nearest other rows.

    Nearness is the cosine of the original vectors in double precision, ties go to
    the smaller ``vec_id``.  A query looks through as many cells as pilot queries need to
    find ``recall`` of their neighbours; 1 makes the search exact.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer candidates.

    Rows take no part if the id or vector is null, the vector is zero or of another
    length than most, or a component is null or not finite.  Of rows that repeat an
    id, one counts.  The centroids are fitted on at most ``FITTED`` vectors, chosen by
    a hash of the id; every vector is indexed.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    used = used.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))
    used = staged(used.groupBy("vec_id").agg(F.min("embedding").alias("vector")), "vectors")
    lengths = used.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    used = used.where(F.size("vector") == lengths["n"])
    sample = used.orderBy(F.xxhash64("vec_id")).limit(FITTED).select("vector").toPandas()["vector"]
    rows = min(MOST_ROWS, max(CENTROIDS, lengths["count"] // _ENTRIES))  # larger tables get finer cells
    left, right = (centroids(x, n) for x, n in zip(halves(sample), (rows, CENTROIDS)))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = halves(batch["vector"])
                yield batch.assign(row=closest(a, left), cell=closest(b, right))

    entries = staged(used.mapInPandas(index, "vec_id long, vector array<double>, row int, cell int"), "index")
    sizes = np.zeros((len(left), len(right)), np.int64)
    for r in entries.groupBy("row", "cell").count().collect():  # at most MOST_ROWS times CENTROIDS
        sizes[r["row"], r["cell"]] = r["count"]
    asked = entries.where(F.expr(queries))
    share = needed_share(entries, left, right, sizes, k, recall) if recall < 1 else 1.0
    wanted = max(k + 1, int(np.ceil(share * sizes.sum())))
    parts = [int(n) // _ENTRIES + 1 for n in sizes.sum(1)]  # a row of the index with many entries is cut into parts
    query_parts = asked.count() // _QUERIES + 1

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for q, vector, turn in zip(batch["vec_id"], batch["vector"], batch["turn"]):
                a, b = halves([vector])
                cells = cells_to_visit(((left - a) ** 2).sum(1), ((right - b) ** 2).sum(1), sizes, wanted)
                for row, mask in cells.items():
                    mask -= mask >> 63 << 64
                    rows += [(q, vector, mask, row, part, turn) for part in range(parts[row])]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "visited", "row", "part", "turn"])

    turn = F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int").alias("turn")
    visits = asked.select("vec_id", "vector", turn).mapInPandas(
        visit, "query_id long, vector array<double>, visited long, row int, part int, turn int"
    )
    part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, parts)), F.col("row") + 1)).cast("int")
    turns = F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("turn")
    blocks = entries.select("vec_id", "vector", "cell", "row", part.alias("part"), turns)
    key = ["row", "part", "turn"]
    best = (
        visits.groupBy(*key)
        .cogroup(blocks.groupBy(*key))
        .applyInPandas(lambda q, e: _nearest_in_block(q, e, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all embeddings."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
