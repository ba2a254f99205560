"""Removing lines that repeat over the pages of a site.

The share of a site's pages that hold a line tells menus, banners and notices
from text: a line is dropped from every page of a site where its share exceeds
a ratio.  Copies of a text share all its lines too, so near copies are counted as
one page: their text stays for document deduplication to choose from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import free_name, read_table, staged

#: White space around a line that doesn't make it another line.
_AROUND = " \t\x0b\x0c\r"
#: A line on more than half of a site's pages, and on so many, is part of the frame even where hardly any text is left.
FRAME_PAGES = 10


def _lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(_AROUND)))


def repeated_lines(pages: DataFrame, site: str, ratio: float, min_pages: int) -> DataFrame:
    """The lines to drop, as one row for each site: ``site`` and ``line_keys`` (64-bit hashes).

    A line counts once for each page that holds it, and pages with the same text are one
    page.  Lines on more than half of ``FRAME_PAGES`` or more pages are the site's frame.  A
    page is a copy if other pages hold more than half of the characters it has beside
    the frame; copies that have their most widespread such line in common count as
    one page.  A site has at most its mean number of lines a page, divided by ``ratio``,
    in ``line_keys``.
    """
    host = F.coalesce(F.col(site), F.lit("")).alias("site")
    # a page is hashed before its lines are taken apart, or Spark would hash it again for each line
    whole = pages.select(host, F.xxhash64("text").alias("page"), "text")
    line = F.explode(F.transform(_lines("text"), lambda x: F.struct(_key(x).alias("key"), F.length(F.trim(x, F.lit(_AROUND))).alias("size"))))
    lines = whole.select("site", "page", line.alias("line")).select("site", "page", "line.*").where("size > 0")
    # copies go before lines are counted, so that a line on very many pages is dealt over all tasks
    lines = staged(lines.distinct(), "page-lines")
    sizes = lines.groupBy("site", "page").agg(F.sum("size").alias("size"))
    totals = sizes.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    shared = lines.groupBy("site", "key").agg(F.count(F.lit(1)).alias("holding")).where(f"holding >= {max(2, min_pages)}")
    frame = (F.col("holding") >= FRAME_PAGES) & (F.col("holding") * 2 > F.col("pages"))
    shared = staged(shared.join(totals, "site").select("site", "key", "holding", frame.alias("frame")), "shared-lines")

    held = staged(lines.join(shared, ["site", "key"]), "held-lines")
    widest = F.max(F.when(~F.col("frame"), F.struct("holding", "key")))["key"]
    framed, common = (F.coalesce(F.sum(F.when(F.col("frame") == f, F.col("size"))), F.lit(0)) for f in (True, False))
    about = held.groupBy("site", "page").agg(framed.alias("framed"), common.alias("common"), widest.alias("copied"))
    copies = about.join(sizes, ["site", "page"]).where("2 * common > size - framed").select("site", "page", "copied")
    copies = staged(copies, "copied-pages")
    fewer = copies.groupBy("site").agg((F.count(F.lit(1)) - F.count_distinct("copied")).alias("fewer"))

    one = held.where("not frame").join(copies, ["site", "page"], "left").select("site", "key", F.coalesce("copied", "page").alias("page"))
    found = one.distinct().groupBy("site", "key").agg(F.count(F.lit(1)).alias("holding")).where(F.col("holding") >= min_pages)
    totals = totals.join(fewer, "site", "left").select("site", (F.col("pages") - F.coalesce("fewer", F.lit(0))).alias("pages"))
    found = found.join(totals, "site").where(F.col("holding") > F.col("pages") * ratio)
    found = found.select("site", "key").union(shared.where("frame").select("site", "key"))
    return found.groupBy("site").agg(F.collect_list("key").alias("line_keys"))


def drop_repeated_lines(pages: DataFrame, site: str = "source", ratio: float = 0.05, min_pages: int = 2) -> DataFrame:
    """Drop from ``text`` each line that more than ``ratio`` of its site's pages hold, and at least ``min_pages``.

    All rows and columns stay.  White space around a line doesn't matter, and blank lines
    are never dropped.  Copies and near copies of a page count as one page: they lose the
    site's frame like any other page, but keep the text that only they share, for
    document deduplication.  A null text stays null, and rows without a site form
    one site.
    """
    bad = staged(repeated_lines(pages, site, ratio, min_pages), "repeated-lines")
    keys, of = free_name("line_keys", pages), free_name("site_key", pages)
    bad = bad.select(F.col("site").alias(of), F.col("line_keys").alias(keys))
    joined = pages.join(bad, F.coalesce(pages[site], F.lit("")) == bad[of], "left")
    left = F.array_join(F.filter(_lines("text"), lambda x: ~F.array_contains(keys, _key(x))), "\n")
    cleaned = F.when(F.col(keys).isNull(), F.col("text")).otherwise(left)
    return joined.select(*[cleaned.alias(c) if c == "text" else pages[c] for c in pages.columns])


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat over more than 5% of their source."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
