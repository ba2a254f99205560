"""Sharding, packing and mixing: rules that must hold for every layout."""

from __future__ import annotations

import bisect
import heapq
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripstar.llm import mixing, packing, sharding


def test_schedule_equals_single_steps_of_longest_first():
    pick = random.Random(3)
    for _ in range(30):
        sizes = [(s, pick.randint(1, 40)) for s in pick.sample(range(1, 500), pick.randint(1, 30))]
        shards = pick.randint(1, 9)
        loads = [0] * shards
        for size in sorted((s for s, n in sizes for _ in range(n)), reverse=True):
            heapq.heapreplace(loads, loads[0] + size)
        plan = sharding.schedule(sizes, shards)
        found = Counter()
        for size, first, last, shard in plan:
            found[shard] += size * (last - first)
        assert sorted(found[s] for s in range(shards)) == sorted(loads)
        for size, count in sizes:
            spans = sorted((f, t) for s, f, t, _ in plan if s == size)
            assert spans[0][0] == 0 and spans[-1][1] == count and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_shards_keep_copies_together_and_number_their_rows(odd_docs, odd_rows, no_docs):
    found = sharding.shard_by_size(odd_docs, 4).collect()
    sizes = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, *_ in odd_rows)
    assert sorted((r["size"], r["text_crc32"]) for r in found) == sizes
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.shard_by_size(no_docs, 4).count() == 0


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> int:
    room: list[int] = []
    for n in sorted(lengths.tolist(), reverse=True):
        at = bisect.bisect_left(room, n)
        left = room.pop(at) - n if at < len(room) else capacity - n
        bisect.insort(room, left)
    return len(room)


def test_placed_pieces_fill_sequences_without_gap_or_overlap():
    pick = np.random.default_rng(5)
    lengths = pick.integers(1, 2049, 5000)
    where, offset = packing.place(lengths, 2048)
    assert where.max() + 1 <= 1.02 * best_fit_decreasing(lengths, 2048)
    for b in np.unique(where):
        spans = sorted(zip(offset[where == b], lengths[where == b]))
        assert spans[0][0] == 0 and all(a + n == c for (a, n), (c, _) in zip(spans, spans[1:]))
        assert sum(spans[-1]) <= 2048


def tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def test_word_cache_equals_direct_encoding(odd_rows):
    cache = packing.WordCache(tokenizer())
    odd = ["a.b c's Don't. x...y", "<|endoftext|> <|ENDOFTEXT|>, é́.", "ΣΑΣ ab²! ª ÀÉ", "a　b\xa0c\x1cd", "!?.. 12ab,,"]
    for text in [*odd, *(t or "" for _, t, *_ in odd_rows)]:
        ids = cache.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == ids


def test_packed_documents_can_be_read_back(odd_docs, odd_rows, no_docs):
    path = tokenizer()
    found = packing.pack(packing.token_pieces(odd_docs, path, 512), 512, group=60).collect()
    cache = packing.WordCache(path)
    pieces, spans = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r["tokens"]) == 4 * r["length"] and 0 < r["length"] <= 512
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"])))
        spans[r["sequence_id"]].append((r["offset"], r["length"]))
    once = {i: t for i, t, *_ in odd_rows if i is not None and [x[0] for x in odd_rows].count(i) == 1}
    for i, text in once.items():
        assert b"".join(t for _, t in sorted(pieces[i])) == cache.ids(text or "") + bytes(4)
    for s in map(sorted, spans.values()):
        assert s[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(s, s[1:])) and sum(s[-1]) <= 512
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def test_every_source_stays_within_a_block_of_its_share():
    blocks, weights = {"a": 500, "b": 300, "c": 90, "d": 7}, {"a": 5.0, "b": 3.0, "c": 1.1, "d": 0.07}
    order = mixing.interleave(blocks, weights)
    assert Counter(s for s, _ in order) == blocks
    assert all([b for s, b in order if s == x] == list(range(n)) for x, n in blocks.items())
    seen, total = Counter(), sum(weights.values())
    for at, (s, _) in enumerate(order, 1):
        seen[s] += 1
        assert all(abs(seen[x] - at * w / total) < 1.000001 for x, w in weights.items())
        if seen[s] == blocks[s]:
            break


def test_sources_keep_their_share_of_the_rows_to_the_end(spark):
    counts = {"large": 100, **{f"small{i}": 10 for i in range(20)}, "one": 1}
    docs = spark.createDataFrame([(i, s) for s, n in counts.items() for i in range(n)], "doc_id long, source string")
    seen, total = Counter(), sum(counts.values())
    for at, r in enumerate(mixing.mix(docs).orderBy("position").collect(), 1):
        seen[r["source"]] += 1
        assert all(abs(seen[s] - at * n / total) < 1.000001 for s, n in counts.items())


def test_mixing_places_every_row_once(odd_docs, odd_rows, no_docs):
    found = mixing.mix(odd_docs, {"s0": 2, "s1": 1}).collect()
    assert sorted(r["position"] for r in found) == list(range(len(odd_rows)))
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:4] for r in found), key=key) == sorted(odd_rows, key=key)
    start = Counter(r["source"] for r in sorted(found, key=lambda r: r["position"])[:12])
    assert start["s0"] >= start["s1"]
    assert mixing.mix(no_docs).count() == 0


def test_extra_columns_of_any_name_survive(spark):
    names = ["_source", "_block", "_start", "_part", "_turn", "_shift", "_row", "_group", "_number", "part", "turn", "shift", "row", "source_key"]
    fields = ", ".join(f"{n} int" for n in names)
    rows = [(i, f"s{i % 2}", 0, 1 + i, *range(i, i + len(names))) for i in range(40)]
    table = spark.createDataFrame(rows, f"doc_id long, source string, piece int, length long, {fields}")
    for out in (mixing.mix(table), packing.pack(table, 64)):
        assert sorted(map(tuple, out.select(*table.columns).collect())) == rows
