"""Token counts of every prefix against direct encoding."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tripstar.llm import token_counts


@pytest.fixture(scope="module")
def model() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(count: int) -> list[str]:
    """Made-up texts of letters, runs of spaces, line breaks, marks and characters that the model lacks."""
    pick = random.Random(1)
    parts = ["a", "b", "the", "ing", "er", " ", "  ", "▁", "\n", "\t", "\x00", "", "é", "é", "日本", "語", "<s>", "</s>", "<0x0A>", "0.5", "’"]
    return ["", " ", "▁", "\n", *("".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(count))]


def test_every_prefix_costs_what_its_encoding_has(model):
    counter, direct = token_counts.PrefixCounter(model), SentencePieceProcessor(model_file=model)
    for text in odd_texts(400):
        expected = [len(direct.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected
        for budget in (0, 1, 2, 7, 1000):
            fitting = max(i for i, n in enumerate(expected) if n <= budget)
            assert counter.measure(text, budget) == (expected[-1], fitting)


def test_documents_are_counted_whole(spark, model, odd_docs, odd_rows, no_docs):
    direct = SentencePieceProcessor(model_file=model)
    found = token_counts.count_tokens(odd_docs.withColumnRenamed("row", "fitting"), model, 50)
    assert found.columns == ["doc_id", "text", "source", "fitting", "n_tokens", "fitting_1"]
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert r["n_tokens"] == len(direct.encode(r["text"] or ""))
        assert len(direct.encode((r["text"] or "")[: r["fitting_1"]])) <= 50
    assert token_counts.count_tokens(no_docs, model).count() == 0


def test_stored_counts_answer_cuts_and_costs_in_sql(spark, model):
    texts = [*odd_texts(60), None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    stored = token_counts.with_prefix_counts(docs, model)
    counter = token_counts.PrefixCounter(model)
    answers = stored.select(
        "text", token_counts.tokens_before("prefix_tokens", 9).alias("cost"), token_counts.characters_within("prefix_tokens", 5).alias("cut")
    )
    for r in answers.collect():
        text = r["text"] or ""
        assert r["cost"] == counter.measure(text[:9], 0)[0]
        assert r["cut"] == counter.measure(text, 5)[1]


def test_the_job_reports_sizes_and_the_limit(spark, model, tmp_path, odd_docs, odd_rows):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    direct = SentencePieceProcessor(model_file=model)
    key = lambda r: tuple((x is None, x) for x in r)
    counts = [(i, len((t or "").encode()), len(direct.encode(t or ""))) for i, t, *_ in odd_rows]
    found = token_counts.document_tokens(spark, str(tmp_path), model).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(((*c, c[2] > 4096) for c in counts), key=key)
