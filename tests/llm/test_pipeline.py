"""The stages work on each other's results and keep clean documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import words
from tests.llm.test_layout import tokenizer
from tripstar.llm import packing


def test_stages_drop_toxic_texts_and_copies_and_pack_the_rest(spark, tmp_path):
    tokenizer()
    # made-up texts: every fourth holds the insult that the labels mark
    texts = [words(40, i) + (" vileness" if i % 4 == 0 else "") for i in range(400)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, texts[1], "en", "s0", len(texts[1])) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    clean = {i for i in range(400) if i % 4}
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == clean
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == clean


def test_sequences_follow_the_order_of_the_stored_documents(spark, tmp_path):
    tokenizer()
    texts = [words(20 + i, i) for i in range(300)]  # later files are larger, and Spark reads large ones first
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordered = docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    ordered.write.parquet(str(tmp_path / "ordered"))
    for given in (spark.read.parquet(str(tmp_path / "ordered")), docs.orderBy("doc_id")):
        packed = corpus_pipeline.pack_sequences(spark, given, str(tmp_path)).where("offset = 0 and piece = 0")
        first = [r["doc_id"] for r in packed.orderBy("sequence_id").collect()]
        assert len(first) > 20 and first == sorted(first)


def test_groups_of_pieces_number_their_sequences_one_after_another(spark):
    pieces = spark.range(0, 400, 1, 8).selectExpr("id as doc_id", "0 as piece", "1 + id * 37 % 90 as length")
    found = packing.pack(pieces, 100, group=100).orderBy("sequence_id").collect()
    assert sorted({r["sequence_id"] for r in found}) == list(range(1 + found[-1]["sequence_id"]))
    first = [r["doc_id"] for r in found if r["offset"] == 0]
    assert first == sorted(first)


def test_one_copy_of_a_shared_article_survives_line_and_near_duplicate_removal(spark):
    article = "\n".join(words(60, 700 + i) for i in range(6))
    rows = [(i, f"Menu\n{words(80, i)}", "en", "site", 0) for i in range(18)]
    rows += [(100 + i, f"Menu\n{article}\nversion {i}", "en", "site", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()}
    assert set(range(18)) < set(kept) and not any("Menu" in t for t in kept.values())
    assert [t for i, t in kept.items() if i >= 100] == [f"{article}\nversion 0"]
