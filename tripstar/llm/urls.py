"""Judging URLs by rules and, where none fits, by boosted trees on their form.

The trees see lexical features only: lengths, depth, share of digits, character
entropy, number of parameters, and how often URLs of the same host suffix were
blocked.  They learn from the URLs that a rule or a given label decides.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import read_table, staged

#: Host and start of the path, and the verdict for URLs below them.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: URLs that the trees are fitted on, at most.
MAX_URLS = 20_000
#: Parts that labelled URLs are dealt into for statistics of their suffixes.
_FOLDS = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "suffix_share", "suffix_count"]


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host, ASCII letters in lower case, and path; both empty for null and without ``://``."""
    text, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule for a host and its subdomains whose path starts the URL's, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column | str, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    length = F.length(url).cast("double")
    count = lambda c: (length - F.length(F.replace(url, c))) / length
    each = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(c == "", 0.0).otherwise(-count(c) * F.log2(count(c))))
    return {
        "length": length,
        "host_length": F.length(host).cast("double"),
        "depth": F.size(F.split(path, "/")).cast("double"),
        "digits": F.coalesce(F.length(F.regexp_replace(url, "[^0-9]", "")) / F.nullif(length, F.lit(0.0)), F.lit(0.0)),
        "entropy": F.when(length > 0, F.aggregate(each, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0),
        "parameters": F.when(url.contains("?"), F.size(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&"))).otherwise(0).cast("double"),
    }


def judge(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, max_urls: int = MAX_URLS, trees: int = 20
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``) and ``block_score`` (0 to 1; 0 or 1 where a rule decides).
    The trees are fitted on at most ``max_urls`` URLs that rules decide, chosen by a
    hash.  If those have one verdict only, every other URL gets it; if there are none,
    it is allowed.  Rules are meant to be a short list; null URLs have an empty host.
    """
    host, path = url_parts("url")
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("label", F.when(F.col("fit.verdict") == "block", 1.0).when(F.col("fit").isNotNull(), 0.0))
    rows = rows.withColumns(lexical_features("url", F.col("host"), F.col("path")))
    rows = staged(rows.withColumn("suffix", F.substring_index("host", ".", -2)), "url-features")

    # a labelled URL sees the labels of its suffix in the other folds only, or the trees would learn its own label
    fold = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)).cast("int")
    of_fold = lambda k: F.struct(F.count(F.when(fold == k, F.col("label"))).alias("known"), F.sum(F.when(fold == k, F.col("label"))).alias("blocked"))
    suffixes = rows.groupBy("suffix").agg(
        F.count("label").alias("all_known"), F.sum("label").alias("all_blocked"), F.array(*map(of_fold, range(_FOLDS))).alias("folds")
    )
    known, blocked = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).head()
    usual = blocked / max(known, 1)
    rows = rows.join(suffixes, "suffix").withColumn("own", F.when(F.col("label").isNotNull(), F.get("folds", fold)))
    others = F.col("all_known") - F.coalesce("own.known", F.lit(0))
    other_blocked = F.coalesce("all_blocked", F.lit(0.0)) - F.coalesce("own.blocked", F.lit(0.0))
    rows = rows.withColumns({"suffix_share": (other_blocked + 20 * usual) / (others + 20), "suffix_count": F.log1p(others)})
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    if 0 < blocked < known:
        sample = rows.where("label is not null").select("url", "label", "features")
        sample = sample.orderBy(F.xxhash64("url"), "url").limit(max_urls).select("label", "features")
        model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=4, seed=7).fit(staged(sample, "labelled-urls"))
        rows = model.transform(rows).withColumn("score", F.element_at(vector_to_array("probability"), 2))
    else:
        rows = rows.withColumn("score", F.lit(float(usual)))
    score = F.coalesce("label", "score")
    verdict = F.when(score >= 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"), score.alias("block_score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge(read_table(spark, tables_dir, "pages"))
