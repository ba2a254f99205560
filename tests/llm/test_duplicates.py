"""Near and exact duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import xxhash

from tests.llm.conftest import words
from tripstar.llm import block_names, simhash
from tripstar.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes: list, linked) -> dict:
    """Smallest member of each node's group, by joining sets."""
    group = {n: {n} for n in nodes}
    for a, b in combinations(nodes, 2):
        if group[a] is not group[b] and linked(a, b):
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(g) for n, g in group.items()}


def test_fingerprints_follow_their_definition(odd_rows):
    for _, text, *_ in odd_rows:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_some_table_ignores_any_few_differing_bits():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for places in combinations(range(64), radius):
            apart = sum(1 << p for p in places)
            assert any(not m & apart for m in masks)


def _close_values(count: int) -> list[int]:
    pick = random.Random(1)
    values = set()
    while len(values) < count:
        value = pick.getrandbits(64)
        for _ in range(pick.randint(1, 40)):  # a chain of neighbours
            values.add(value - (value >> 63 << 64))
            for _ in range(pick.randint(1, 4)):
                value ^= 1 << pick.randrange(64)
    return sorted(values)


def test_links_connect_all_pairs_within_the_radius(spark):
    values = _close_values(400)
    expected = groups_of(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    table = spark.createDataFrame([(v,) for v in values], "fp long")
    for compare in (2048, 4):  # the second deals nearly every bucket out again by finer masks
        links = [tuple(r) for r in simhash.near_links(table, 3, compare).collect()]
        found = groups_of(values, lambda a, b, pairs=set(links) | {(b, a) for a, b in links}: (a, b) in pairs)
        assert found == expected


def test_components_of_chains_stars_and_null_ends(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1001 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (7, None), (0, 1)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert len(roots) == 201 + 51
    assert len({roots[i] for i in range(201)}) == 1 and len({roots[1000 + i] for i in range(51)}) == 1
    assert roots[0] != roots[1000]
    assert components(links.limit(0)).count() == 0


def test_near_duplicate_groups_name_their_smallest_document(odd_docs, odd_rows, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    prints = [(i, plain_fingerprint(t)) for i, t, *_ in odd_rows]
    root = groups_of(sorted({p for _, p in prints}), lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for i, p in prints:
        if i is not None:
            least[root[p]] = min(i, least.get(root[p], i))
    key = lambda r: tuple((x is None, x) for x in r)
    expected = sorted(((i, p - (p >> 63 << 64), least.get(root[p])) for i, p in prints), key=key)
    assert sorted(map(tuple, found), key=key) == expected
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(odd_docs, odd_rows, no_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_docs).collect()}
    rows = [tuple(r) for r in kept.collect()]
    ids = [r[0] for r in rows]
    assert {i for i in ids if i is not None} == {c for i, c in groups.items() if i is not None}
    prints = [plain_fingerprint(t) for _, t, *_ in odd_rows]
    root = groups_of(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 3)
    assert sorted(root[plain_fingerprint(r[1])] for r in rows) == sorted(set(root.values()))
    assert set(rows) <= set(odd_rows) and simhash.keep_one_of_each(no_docs).count() == 0


def test_a_unique_text_outlives_a_copy_of_the_same_id(spark):
    rows = [(1, words(50, 1)), (2, words(50, 1)), (2, words(50, 2)), (3, words(50, 3)), (3, words(50, 3))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]


def expected_copies(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for i, text, *_ in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(plain, []).append((-len(text or ""), i is None, i or 0))
    out = []
    for plain, members in groups.items():
        best = min(members)
        digest = hashlib.sha256(plain.encode()).hexdigest()
        taken = False
        for m in sorted(members):
            out.append((None if m[1] else m[2], None if best[1] else best[2], len(members), not taken, digest))
            taken = True
    return out


def test_exact_duplicates_at_any_block_size(odd_docs, odd_rows, no_docs):
    key = lambda r: tuple((x is None, x) for x in r)
    expected = sorted(expected_copies(odd_rows), key=key)
    for block in (block_names.BLOCK, 700):  # the second names blocks over many levels
        found = block_names.exact_duplicates(odd_docs, block).collect()
        assert sorted(map(tuple, found), key=key) == expected
    assert block_names.exact_duplicates(no_docs).count() == 0
