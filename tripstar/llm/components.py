"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``, both long) its component.

    Returns ``node`` and ``root``; two nodes share a root exactly when a chain
    of links joins them.  Nodes without a link to another node are absent, and
    links with a null end are ignored.

    In each round every node hooks onto the neighbour of least priority, where
    priorities are hashes drawn anew, two hooks are followed at once, and the
    links are rewritten between the survivors.  The number of nodes left falls
    by a constant factor a round.  A node of very many links costs one row for
    each task, because the least neighbour is a partially aggregated minimum.
    """
    edges = links.where("a <> b").select("a", "b").distinct()
    edges = staged(edges, "links")
    roots = None
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(c: str, seed: int = turn):
            return F.struct(F.xxhash64(F.col(c), F.lit(seed)).alias("h"), F.col(c).alias("n"))

        both = edges.select("a", "b").union(edges.select("b", "a"))
        hook = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("least"))
        hook = hook.select("node", F.least(F.col("least"), rank("node"))["n"].alias("up"))
        hook = staged(hook, "hooks")
        onward = hook.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hook = hook.join(onward, "up").select("node", "top")
        hook = staged(hook, "hooks")
        if roots is None:
            roots = hook.select("node", F.col("top").alias("root"))
        else:
            moved = hook.select(F.col("node").alias("root"), "top")
            roots = staged(
                roots.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots"
            )
        left = hook.select(F.col("node").alias("a"), F.col("top").alias("a_top"))
        right = hook.select(F.col("node").alias("b"), F.col("top").alias("b_top"))
        edges = staged(
            edges.join(left, "a")
            .join(right, "b")
            .where("a_top <> b_top")
            .select(F.least("a_top", "b_top").alias("a"), F.greatest("a_top", "b_top").alias("b"))
            .distinct(),
            "links",
        )
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
