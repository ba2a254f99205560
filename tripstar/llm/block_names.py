"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of fixed size.  The distinct blocks are sorted and
numbered, so that equal blocks, and only those, share an integer name.  Then
neighbouring names are paired and the distinct pairs are numbered in the same
way, until each document has one name.  Names stand for whole contents, not for
hashes, so two documents share a name only if their texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of normalised text in a block.
BLOCK = 1 << 16


def text_blocks(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Cut every text, without its ASCII white space, into blocks.

    Returns ``row`` (a number for each input row), ``doc_id``, ``points`` (code
    points of the original text), ``text_sha256``, ``pos`` and ``block``, which is
    compressed: compression is reversible, so blocks are equal exactly when
    their contents are.  ``text_sha256`` is only there to be reported.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=1, write_content_size=False)
        for batch in batches:
            out = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                text = text or ""
                data = text.encode().translate(None, WHITE_SPACE)
                digest = hashlib.sha256(data).hexdigest()
                for pos, at in enumerate(range(0, max(1, len(data)), block)):
                    out.append((row, doc_id, len(text), digest, pos, packer.compress(data[at : at + block])))
            frame = pd.DataFrame(out, columns=["row", "doc_id", "points", "text_sha256", "pos", "block"])
            yield frame.astype({"doc_id": "Int64"})

    # the number of a row depends on its place in the input only, so it survives a lost task
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInPandas(
        rows, "row long, doc_id long, points long, text_sha256 string, pos int, block binary"
    )


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace the columns ``content`` by ``name``, one integer for each distinct content.

    Distinct contents are found with a partial aggregate, so a content that many
    rows share is shuffled once for each task, and the join back has one row for
    each content.  Sorting within the partitions makes the numbers repeatable.
    Contents must not be null.
    """
    names = rows.select(*content).distinct().sortWithinPartitions(*content)
    names = names.select(F.monotonically_increasing_id().alias("name"), *[F.col(c).alias(f"_{c}") for c in content])
    same = [rows[c] == names[f"_{c}"] for c in content]
    return rows.join(names, same).drop(*content, *[f"_{c}" for c in content])


def document_names(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Name every row's text: ``level`` and ``name`` are equal exactly for equal texts.

    Returns ``row``, ``doc_id``, ``points``, ``text_sha256``, ``level`` and ``name``.
    Texts are compared without ASCII white space; null counts as empty.
    """
    named = staged(_named(text_blocks(docs, block), ["block"]), "block-names")
    about = named.where("pos = 0").select("row", "doc_id", "points", "text_sha256")
    lengths = named.groupBy("row").agg(F.max("pos").alias("last"))
    longer = lengths.where("last > 0").select("row")
    done = named.join(longer, "row", "left_anti").select("row", F.lit(0).alias("level"), "name")
    rest = named.join(longer, "row", "left_semi").select("row", "pos", "name")
    level = 0
    while not rest.isEmpty():
        level += 1
        # a last name without a right neighbour is paired with -1, which is no name
        side = lambda odd: F.coalesce(F.max(F.when(F.col("pos") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = rest.groupBy("row", (F.col("pos") / 2).cast("int").alias("half")).agg(
            side(0).alias("left_name"), side(1).alias("right_name")
        )
        rest = staged(_named(pairs.withColumnRenamed("half", "pos"), ["left_name", "right_name"]), "pair-names")
        longer = rest.where("pos > 0").select("row").distinct()
        done = done.union(rest.join(longer, "row", "left_anti").select("row", F.lit(level).alias("level"), "name"))
        rest = rest.join(longer, "row", "left_semi")
    return about.join(done, "row")


def exact_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by equal text and choose the one that stays.

    Texts are equal if they are identical without ASCII white space; null counts
    as empty.  The row with the most code points in its original text stays, then
    the one with the smallest ``doc_id``, a null ``doc_id`` last.  Of rows that
    repeat a ``doc_id`` and a text one stays.  Returns, for each input row,
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    named = staged(document_names(docs, block), "document-names")
    order = F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = named.groupBy("level", "name").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select(
        "level", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place and the size of its group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
