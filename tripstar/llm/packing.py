"""Packing tokenised documents into training sequences by the sum-of-squares rule.

A sequence holds a fixed number of tokens.  A piece of text goes where the sum,
over all gap sizes, of the squared number of open sequences with that gap
becomes smallest.  This keeps gaps of every size in supply, so that later pieces
find one they fill.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tripstar.llm.common import free_name, read_table, staged

#: Pieces packed together: enough for nearly full sequences, a few MB in a task.
GROUP = 100_000
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Chunks and words whose ids a Python worker remembers before it starts anew.
_CHUNKS, _WORDS = 300_000, 600_000


class WordCache:
    """Token ids of texts by ``tokenizers``, each distinct word being tokenised once.

    For tokenizers that drop white space, never join characters across it, fold
    case and split letters from marks, as vocabularies with word ends do; ``ids``
    then equals the direct encoding.  Ids are little-endian unsigned 32-bit
    numbers in bytes.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of one lower-case word of Latin letters: what the vocabulary's merges make of it."""
        if word not in self.words:
            if len(self.words) >= _WORDS:
                self.words.clear()
            symbols = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
            self.words[word] = np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], "<u4").tobytes()
        return self.words[word]

    def chunk(self, chunk: str) -> bytes:
        """Ids of what stands between white space; marks after a word are tokenised apart from it."""
        core = chunk.rstrip(string.punctuation)
        if not core.isalpha() or not core.isascii() and max(core) > "\xff":
            return self.direct(chunk)
        marks = chunk[len(core) :]
        if marks and marks not in self.chunks:
            self.chunks[marks] = self.direct(marks)
        return self.word(core.lower()) + (self.chunks[marks] if marks else b"")

    def ids(self, text: str) -> bytes:
        if _SEPARATORS.search(text):  # Python takes these for white space, the tokenizer doesn't
            return self.direct(text)
        chunks, known = text.split(), self.chunks
        if len(known) > _CHUNKS:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = self.chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=1)
def word_cache(path: str) -> WordCache:
    """The cache of this Python process, kept from task to task."""
    return WordCache(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Tokenise every text, close it with the id ``end`` and cut what is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids).  A null
    text counts as empty and gives one piece that holds the end id alone.
    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cache = word_cache(tokenizer)
        last = np.array([end], "<u4").tobytes()

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    data = cache.ids(text or "") + last
                    for k, at in enumerate(range(0, len(data), 4 * capacity)):
                        cut = data[at : at + 4 * capacity]
                        yield doc_id, k, at // 4, len(cut) // 4, cut

        made = pieces()
        while part := list(islice(made, 2000)):
            yield pd.DataFrame(part, columns=["doc_id", "piece", "start", "length", "tokens"]).astype({"doc_id": "Int64"})

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInPandas(rows, "doc_id long, piece int, start long, length long, tokens binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule.

    Pieces are taken from the longest to the shortest.  ``open_`` counts the open
    sequences by gap.  Moving one from gap g to g - s changes the sum of squares
    by 2 (count[g - s] - count[g]) + 2; a new sequence counts as gap ``capacity``
    with count 0, and a full one is no longer open.
    """
    order = np.argsort(-lengths, kind="stable")
    count = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in order.tolist():
        s = int(lengths[i])
        change = count[: capacity + 1 - s] - count[s:]  # of gap s, s + 1, ..., capacity
        change[0] -= 1  # a filled sequence leaves the sum
        change[-1] += 1  # a new one joins it
        usable = count[s:] > 0
        usable[-1] = True
        gap = s + int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)))
        if gap == capacity:
            b, made = made, made + 1
        else:
            b = bins[gap].pop()
            count[gap] -= 1
        where[i], offset[i] = b, capacity - gap
        if gap > s:
            bins[gap - s].append(b)
            count[gap - s] += 1
    return where, offset


def pack(pieces: DataFrame, capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Neighbouring input partitions form groups of about ``group`` pieces, so that each
    task packs a bounded number and every group leaves only a few sequences with room.
    Sequences are numbered from 0, group after group and within a group by the place of
    their first piece in the input, so that an order which mixes sources carries over.
    ``length`` must lie between 1 and ``capacity``.  Rows may repeat and ``doc_id``
    may be null.  Other columns are kept.
    """
    row, of = free_name("row", pieces), free_name("packing_group", pieces)
    kept = staged(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    part = F.shiftright(row, 33)  # the input partition, as monotonically_increasing_id numbers it
    count, parts = kept.agg(F.count(F.lit(1)), F.coalesce(F.max(part), F.lit(0)) + 1).head()
    groups = min(parts, 1 + count // group)

    def rows(key: tuple, batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(row)
        where, offset = place(batch["length"].to_numpy(np.int64), capacity)
        opened = where[offset == 0]  # each sequence once, in the order of the input
        number = np.empty_like(opened)
        number[opened] = np.arange(len(opened))
        return pd.DataFrame({"_row": batch[row], "_group": key[0], "_number": number[where], "offset": offset})

    narrow = kept.select(row, "length", F.floor(part * groups / parts).alias(of))
    placed = narrow.groupBy(of).applyInPandas(rows, "_row long, _group long, _number long, offset long")
    placed = staged(placed, "places")
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)  # one row for each group
    starts = placed.groupBy("_group").agg((F.max("_number") + 1).alias("_size"))
    starts = starts.select("_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    placed = placed.join(F.broadcast(starts), "_group")
    placed = placed.select(F.col("_row").alias(row), (F.col("_start") + F.col("_number")).alias("sequence_id"), "offset")
    return kept.join(placed, row).drop(row)


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(pieces)


def default_tokenizer() -> str:
    """The lower-casing vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
