"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair encodings have a property that makes counting a matter of table look-ups:
a row of tokens is the encoding of its text exactly when every two neighbours are
the encoding of theirs.  So a prefix ends in one token only, the one that fits the
last token of the prefix before it, and has one token more than that prefix.  The
counts of all prefixes then answer how long a text is, where to cut it for a budget
and what any beginning of it costs, without encoding anything again.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripstar.llm.common import free_name, read_table

#: Stretches of text whose counts a Python worker remembers before it starts anew, and their greatest length.
_REMEMBERED, _SHORT = 800_000, 48
#: Neighbours that it remembers to fit or not.
_PAIRS = 1_000_000
_SPACE = "▁"


class PrefixCounter:
    """Token counts of texts and their prefixes for a ``sentencepiece`` BPE model.

    The model must fall back to bytes for unknown characters, keep white space as it
    is and have no piece that goes on after a word's end; others raise a ValueError.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in ids if not special(i)}
        if not any(map(model.is_byte, ids)) or model.normalize(" ﬁ  A\n") != f"{_SPACE * 2}ﬁ{_SPACE * 2}A\n":
            raise ValueError(f"{path}: the model changes texts or has no bytes for unknown characters")
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in self.rank):
            raise ValueError(f"{path}: the model joins words")
        self.endings = {p[i:] for p in self.rank for i in range(len(p))}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a few characters: the best-ranked neighbours are joined first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether two pieces side by side are the encoding of their text."""
        if len(self.fits) > _PAIRS:
            self.fits.clear()
        fits = self.merged(before + piece) == [p for p in (before, piece) if p]
        self.fits[before, piece] = fits
        return fits

    def stretch(self, text: str) -> list[int]:
        """Counts of all prefixes, the empty one first, of a text that nothing before it joins."""
        rank, endings, known = self.rank, self.endings, self.fits
        counts, last = [0], [""]
        for end in range(1, len(text) + 1):
            if text[end - 1] not in endings:  # stands alone, as its bytes
                counts.append(counts[-1] + len(text[end - 1].encode()))
                last.append("")
                continue
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece in rank:
                    fits = known.get((last[start], piece))
                    if fits or fits is None and self.follows(last[start], piece):
                        break
                elif piece not in endings:
                    raise ValueError(f"no token ends the prefix {text[:end]!r}")
            counts.append(counts[start] + 1)
            last.append(piece)
        return counts

    def stretches(self, text: str) -> list[str]:
        """Cut a text where no token can cross: before white space and around line breaks."""
        found = re.findall(f"\n|{_SPACE}+[^{_SPACE}\n]*|[^{_SPACE}\n]+", _SPACE + text.replace(" ", _SPACE)) if text else []
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for part in set(found).difference(self.known):
            if len(part) <= _SHORT:
                self.known[part] = bytes(self.stretch(part))  # at most 4 bytes a character
        return found

    def of(self, part: str) -> bytes | list[int]:
        return self.known.get(part) or self.stretch(part)

    def prefixes(self, text: str) -> np.ndarray:
        """The number of tokens of ``text[:i]`` for each i from 0 to its length."""
        parts = [self.of(part) for part in self.stretches(text)]
        before = accumulate((p[-1] for p in parts), initial=0)
        counts = np.concatenate([[0], *(np.array(list(p[1:])) + n for p, n in zip(parts, before))]).astype(np.int32)
        return np.append(0, counts[2:]) if text else counts  # a text is encoded with a space in front

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens, and of characters in the longest prefix with at most ``budget`` tokens."""
        parts = self.stretches(text)
        counts = [self.of(part) for part in parts]
        ends = list(accumulate(c[-1] for c in counts))
        if not ends or ends[-1] <= budget:
            return (ends[-1] if ends else 0), len(text)
        at = bisect_right(ends, budget)
        left = budget - (ends[at - 1] if at else 0)
        inside = max(i for i, n in enumerate(counts[at]) if n <= left)
        return ends[-1], max(0, sum(map(len, parts[:at])) + inside - 1)


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter of this Python process, kept from task to task."""
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, model: str, budget: int = 4096, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``fitting``, the characters of the longest prefix within ``budget`` tokens, to every row.

    Counts are those of the model file ``model``, which every executor can read, without
    tokens for begin and end.  Null and empty texts have no token.  All rows and columns
    stay, repeated rows too; a column that has one of the new names already keeps it, and
    the new one gets a number.
    """

    @F.pandas_udf("n_tokens long, fitting long")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(model)
        for texts in batches:
            found = [counter.measure(t or "", budget) for t in texts]
            yield pd.DataFrame(found, columns=["n_tokens", "fitting"], dtype="int64")

    both = free_name("measured", docs)
    out = docs.withColumn(both, measured(F.col(text)))
    return out.select(*docs.columns, *[F.col(f"{both}.{c}").alias(free_name(c, docs)) for c in ("n_tokens", "fitting")])


def with_prefix_counts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``prefix_tokens``, the token counts of all prefixes from the empty one on, to every row.

    Store this column where texts are cut or priced again and again: ``tokens_before`` and
    ``characters_within`` answer from it in plain SQL.  Null texts have the empty prefix only.
    """

    @F.pandas_udf("array<int>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = prefix_counter(model)
        for texts in batches:
            yield pd.Series([counter.prefixes(t or "") for t in texts])

    return docs.withColumn(free_name("prefix_tokens", docs), counted(F.col(text)))


def tokens_before(prefix_tokens: Column | str, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters; of the whole text if it is shorter."""
    column = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    end = characters if isinstance(characters, Column) else F.lit(characters)
    return F.get(column, F.least(end, F.size(column) - 1))


def characters_within(prefix_tokens: Column | str, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    longest = lambda best, n: F.struct((best.at + 1).alias("at"), F.when(n <= budget, best.at).otherwise(best.cut).alias("cut"))
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("cut"))
    return F.aggregate(prefix_tokens, start, longest, lambda best: best.cut)


def document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token counts of all documents, and where those over 4096 tokens would be cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    counted = count_tokens(docs, model, 4096)
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "fitting")
