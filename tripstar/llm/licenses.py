"""Finding license texts by diagonal voting.

All rolling word pairs of a text are joined with the word pairs of license
templates.  A pair at word p that a template has at word t votes for the diagonal
p - t, where a copy of the template would start.  Neighbouring diagonals, which
an added or missing word splits, are merged, and a span is accepted if enough of
its template is there.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.common import read_table

#: What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Short phrases, found word for word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Sentences that open or name well-known licenses and their further paragraphs, found also with small changes, and their labels.
TEMPLATES = {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors "
    "or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or "
    "otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental "
    "special exemplary or consequential damages": "bsd",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all "
    "implied warranties of merchantability and fitness in no event shall the author be liable for any special direct "
    "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits": "isc",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
    "an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
    "warranty of merchantability or fitness for a particular purpose": "gpl",
}


def _template_pairs(spark: SparkSession, phrases: dict[str, str], templates: dict[str, str]) -> DataFrame:
    """The word pairs of all templates, and the pair of two empty words that closes every text."""
    rows = [(-1, None, False, 0, 0, "", "")]
    for base, texts in ((True, phrases), (False, templates)):
        for text, label in texts.items():
            words = re.split(SEPARATORS, text)
            if len(words) < 2:
                raise ValueError(f"a template needs two words: {text!r}")
            number = len(rows)
            rows += [(number, label, base, len(words), t, *words[t : t + 2]) for t in range(len(words) - 1)]
    pairs = spark.createDataFrame(rows, "template int, label string, base boolean, n int, t int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def scan(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, share: float = 0.8
) -> DataFrame:
    """Find license phrases and texts in every row of ``docs`` (``doc_id``, ``text``).

    ``phrases`` must stand word for word; of a ``templates`` text the ``share`` of its
    word pairs must stand in order.  The case of A-Z and everything between words is
    ignored.  Returns one row for each input row: ``doc_id``, ``n_words``, ``spans``
    (label, base, start, words, score; in order of start, empty if there are none).
    Null texts count as empty.
    """
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    # rows of equal id and text are scanned as one and counted by the pair of empty words that closes each text
    words = F.concat(F.array_remove(F.split(text, SEPARATORS), ""), F.array(F.lit(""), F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), words.alias("a"))
    pairs = rows.select("doc_id", "text_key", F.posexplode(F.arrays_zip("a", F.expr("slice(a, 2, size(a))").alias("b"))))
    pairs = pairs.select("doc_id", "text_key", "pos", "col.a", "col.b")
    known = F.broadcast(_template_pairs(docs.sparkSession, phrases, templates))  # a row for each word of a template
    votes = pairs.withColumn("pair", F.xxhash64("a", "b")).join(known, "pair").where("a = first and b = second")
    row, template = ["doc_id", "text_key"], ["template", "label", "base", "n"]
    lines = votes.groupBy(*row, *template, (F.col("pos") - F.col("t")).alias("diagonal")).agg(
        F.collect_set("t").alias("seen"), F.min("pos").alias("start"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("votes")
    )
    # a template of n words may shift by n / 8 words between neighbouring diagonals; phrases may not
    of = Window.partitionBy(*row, *template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(of) > F.when(F.col("base"), 0).otherwise(F.floor(F.col("n") / 8))
    lines = lines.withColumn("span", F.sum(F.when(F.coalesce(apart, F.lit(True)), 1).otherwise(0)).over(of))
    spans = lines.groupBy(*row, *template, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("pairs"),
        F.min("start").cast("long").alias("start"),
        (F.max("last") + 2 - F.min("start")).alias("words"),
        F.sum("votes").alias("votes"),
    )
    spans = spans.withColumn("score", F.when(F.col("n") > 0, F.col("pairs") / (F.col("n") - 1)))
    closing = F.col("template") == -1
    spans = spans.where(closing | F.when(F.col("base"), F.col("score") == 1).otherwise(F.col("score") >= share))
    span = F.when(~closing, F.struct("start", "label", "base", "words", "score"))
    found = spans.groupBy(*row).agg(
        F.max(F.when(closing, F.col("start"))).alias("n_words"),
        F.max(F.when(closing, F.col("votes"))).cast("int").alias("copies"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id", "n_words", "spans")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and where the fixed phrases stand."""
    found = scan(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
