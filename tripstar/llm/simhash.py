"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Two texts are linked when their fingerprints differ in few
bits, and a group is everything that links connect.

The search for links uses covering locality-sensitive hashing.  Every bit
position gets a code of ``radius + 1`` bits; a table keeps the positions whose
code has an odd product with the table's own non-zero code.  At most ``radius``
differing positions give fewer equations than the table code has bits, so some
table has an even product with all of them, ignores them, and the pair always
collides there.  No pair within the radius is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged
from tripstar.llm.components import components

BITS = 64
#: Shingles hashed at a time, so that a very long text needs little memory.
_BLOCK = 1 << 15
#: Fingerprints compared with each other directly; larger buckets are split further.
_COMPARE = 2048
#: Rows of small buckets that one task call takes together, on average.
_TOGETHER = 50_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of one text: ASCII lower case, ASCII white space, XXH64 with seed 42.

    Repeated shingles count repeatedly.  A text of fewer words is one shingle;
    a null text or one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:count].tolist()
    stops = ends[min(words, len(tokens)) - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _BLOCK):
        hashes = np.array(
            [digest(joined[i:j], 42) for i, j in zip(starts[at : at + _BLOCK], stops[at : at + _BLOCK])], ">u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big")


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash) and signed 64-bit ``fp`` of every row of ``docs`` (``doc_id``, ``text``)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64)
            yield batch[["doc_id", "text_key"]].assign(fp=values.view(np.int64))

    docs = docs.select(F.col("doc_id").cast("long"), _text_key(), "text")
    return docs.mapInPandas(rows, "doc_id long, text_key long, fp long")


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the tables: 2 ** (radius + 1) - 1 of them."""
    codes = 2 ** (radius + 1)
    position = [1 + i % (codes - 1) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2) for v in range(1, codes)]


def _finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that keep ``mask`` and all but ``radius`` of the blocks its free bits are cut into.

    Bits differing at ``radius`` places touch at most that many blocks, so one of
    these masks keeps every agreeing block.
    """
    free = [i for i in range(BITS) if not mask >> i & 1]
    blocks = [sum(1 << i for i in free[k :: radius + 3]) for k in range(min(radius + 3, len(free)))]
    everything = (1 << BITS) - 1
    return [everything & ~sum(left) for left in combinations(blocks, min(radius, len(blocks)))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links_in_bucket(group: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one bucket; never more than its size."""
    links, rest = [], np.unique(group)
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            near = np.bitwise_count((rest ^ queue.pop()).view(np.uint64)) <= radius
            found, rest = rest[near], rest[~near]
            links += [(int(root), int(x)) for x in found]
            queue += list(found)
    return links


def near_links(values: DataFrame, radius: int, compare: int = _COMPARE) -> DataFrame:
    """Links ``a``, ``b`` among the distinct long ``fp`` of ``values`` that differ in at most ``radius`` bits.

    The links connect exactly what all such pairs connect, without listing all
    pairs.  Buckets of up to ``compare`` fingerprints are compared directly.
    Larger ones are dealt out again by finer masks, until only ``radius`` bits
    stay free and every two members are within the radius by construction.
    """
    spark = values.sparkSession

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["mask", "bucket"])
        ends = np.flatnonzero(np.diff(batch["mask"]) | np.diff(batch["bucket"])) + 1
        links = [x for g in np.split(batch["fp"].to_numpy(np.int64), ends) for x in _links_in_bucket(g, radius)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = []
    waiting, masks = values.select("fp"), covering_masks(radius)
    tables = F.array(*[F.lit(_signed(m)) for m in masks])
    dealt = waiting.select("fp", F.explode(tables).alias("mask"))
    while True:
        dealt = dealt.withColumn("bucket", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "bucket").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("first"))
        sizes = staged(sizes.where("n > 1"), "bucket-sizes")
        free = F.lit(BITS) - F.bit_count("mask")
        shared = dealt.join(sizes, ["mask", "bucket"])
        small = (F.col("n") > 2) & (F.col("n") <= compare) & (free > radius)
        calls = 1 + (sizes.where(small).agg(F.sum("n")).head()[0] or 0) // _TOGETHER
        together = F.pmod(F.xxhash64("mask", "bucket"), F.lit(calls)).alias("call")
        found.append(shared.where(small).groupBy(together).applyInPandas(rows, "a long, b long"))
        near = F.bit_count(F.col("fp").bitwiseXOR(F.col("first"))) <= radius
        star = shared.where(((F.col("n") == 2) & near) | (free <= radius))
        found.append(star.select(F.col("first").alias("a"), F.col("fp").alias("b")))
        large = sizes.where((F.col("n") > compare) & (free > radius))
        over = [r["mask"] for r in large.select("mask").distinct().collect()]  # at most one for each mask in use
        if not over:
            break
        finer = spark.createDataFrame(
            [(m, [_signed(x) for x in _finer_masks(m % (1 << BITS), radius)]) for m in over], "mask long, finer array<long>"
        )
        dealt = (
            shared.join(large.select("mask", "bucket"), ["mask", "bucket"], "left_semi")
            .join(F.broadcast(finer), "mask")
            .select("fp", F.explode("finer").alias("mask"))
            .distinct()
        )
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.where("a <> b")


def _grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """The fingerprints of ``docs`` with ``root``, a fingerprint that names the group, and ``component_id``."""
    prints = staged(fingerprints(docs, words), "fingerprints")
    firsts = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(firsts, radius))
    named = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(least, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns ``doc_id``, ``fp`` (signed long) and ``component_id``, the smallest
    ``doc_id`` that links reach, one row for each input row.  Null texts count
    as empty.  Rows without a ``doc_id`` keep a row, and their group is named by
    its other members (null if it has none).  Other columns are ignored.
    """
    return _grouped(docs, words, radius).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near duplicates in ``docs``: the one of smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so rows that share only a ``doc_id``
    don't fall together.  A row without a ``doc_id`` stays if its group has no other.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = _grouped(docs, words, radius).groupBy("root", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    rows = staged(rows, "distinct-rows")
    first = staged(rows.groupBy("root").agg(F.min("key").alias("first")), "first-rows")
    rows = rows.join(first, "root").select("key.doc_id", "key.text_key", "n", (F.col("key") == F.col("first")).alias("stays"))
    rows = staged(rows.where("n > 1 or not stays"), "repeated-rows").alias("rows")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("rows.doc_id")) & (F.xxhash64(docs["text"]) == F.col("rows.text_key"))
    kept = docs.join(rows, same, "left_anti")
    again = rows.where("stays")  # rows that repeat id and text; one of them stays
    if again.isEmpty():
        return kept
    return kept.union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most three bits apart."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
