"""Repeated lines and license texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.conftest import words
from tripstar.llm import boilerplate, licenses


def test_lines_of_many_pages_of_a_site_go(spark, odd_docs, odd_rows, no_docs):
    own = [f"{words(20, i)}\n\n{words(20, 500 + i)}" for i in range(60)]
    rows = [(i, f"Menu\n{t}\nAbout us", "a" if i < 30 else "b", 0) for i, t in enumerate(own)]
    rows += [(100 + i, words(30, 800 + i) + ("\nAbout us" if i < 12 else ""), None, 0) for i in range(40)]
    rows += [(200 + i, "Menu\n" + words(9, 900), "a", 0) for i in range(12)]  # copies are left to deduplication
    rows += [(300, "Menu\nno frame here", "small", 0), (301, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line_keys int")
    cleaned = boilerplate.drop_repeated_lines(docs, ratio=0.15)
    assert cleaned.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert len(found) == len(rows)
    assert all(found[i] == t for i, t in enumerate(own))
    assert all("About" not in found[100 + i] for i in range(40))
    assert found[200] in (rows[100][1], words(9, 900)) and found[300] == "Menu\nno frame here" and found[301] is None
    assert boilerplate.drop_repeated_lines(odd_docs).count() == len(odd_rows)
    assert boilerplate.drop_repeated_lines(no_docs).count() == 0


def test_short_pages_small_sites_and_copies_lose_their_frame(spark):
    frame = "\n".join(words(40, 70 + i) for i in range(3))
    rows = [(i, f"{frame}\nshort {i}", "framed") for i in range(30)]  # the frame is nearly all of each page
    rows += [(100 + i, f"Menu\n{words(9, i)}", "small") for i in range(3)]
    rows += [(200 + i, f"Menu\n{words(9, 50)}\n{words(9, 51)}", "small") for i in range(12)]
    cleaned = boilerplate.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert all(found[i] == f"short {i}" for i in range(30))
    assert all(found[100 + i] == words(9, i) for i in range(3))
    assert all(found[200 + i] == f"{words(9, 50)}\n{words(9, 51)}" for i in range(12))


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_places(text: str | None, phrase: str) -> list[int]:
    found = plain_words(text)
    parts = phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(parts)] == parts]


def test_phrases_are_found_at_every_place(spark, odd_rows, no_docs):
    texts = [t for _, t, *_ in odd_rows] + [
        "CC-BY cc by, CC BY", "all rights, all rights reserved all rights reserved", "General\nPublic License. ccby",
        "xcc by cc byé cc É by", "reserved all rights", "GNU Lesser General Public License",
        *(f"x all rights reserved.{end}" for end in ("\x85", "\u2028", "\u2029", "\n", "\r\n", "")), "\u212a cc by", "cc",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.scan(docs).collect():
        text = texts[r["doc_id"]]
        assert r["n_words"] == len(plain_words(text))
        for phrase, label in licenses.PHRASES.items():
            assert [s["start"] for s in r["spans"] if s["base"] and s["label"] == label] == plain_places(text, phrase)
    assert licenses.scan(no_docs).count() == 0


def test_changed_license_texts_are_found_and_scattered_words_are_not(spark):
    mit = next(t for t, label in licenses.TEMPLATES.items() if label == "mit")
    changed = mit.replace("free of charge", "entirely free of charge").replace("copy of this", "copy of the")
    rows = [(0, f"{words(30, 1)} {mit.title()}, {words(9, 2)}"), (1, changed), (2, " ".join(reversed(mit.split()))), (3, mit[:40])]
    found = {r["doc_id"]: r["spans"] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["label"], s["start"], s["words"], s["score"]) for s in found[0]] == [("mit", 30, 16, 1.0)]
    assert [s["label"] for s in found[1]] == ["mit"] and found[1][0]["score"] < 1
    assert not found[2] and not found[3]


def plain_cleaning(rows: list[tuple], ratio: float = 0.05) -> dict[int, str | None]:
    """Lines dropped by counting pages one by one; near copies count as one page."""
    strip = lambda line: line.strip(" \t\x0b\x0c\r")
    out = {}
    for site in {r[2] for r in rows}:
        texts = {t for _, t, s in rows if s == site and t is not None}
        pages = {t: {strip(x) for x in t.split("\n")} - {""} for t in texts}
        pages = {t: lines for t, lines in pages.items() if lines}
        holding = Counter(x for lines in pages.values() for x in lines)
        frame = {x for x, n in holding.items() if n >= boilerplate.FRAME_PAGES and 2 * n > len(pages)}
        unit = {}
        for t, lines in pages.items():
            common = {x for x in lines - frame if holding[x] > 1}
            size = lambda some: sum(map(len, some))
            copy = 2 * size(common) > size(lines - frame)
            unit[t] = min(x for x in common if holding[x] == max(holding[y] for y in common)) if copy else t
        bad = {x for x in holding if (n := len({unit[t] for t in pages if x in pages[t]})) > 1 and n > ratio * len(set(unit.values()))}
        for i, t, s in rows:
            if s == site:
                out[i] = t and "\n".join(x for x in t.split("\n") if strip(x) not in bad | frame)
    return out


@pytest.mark.parametrize("size", [2, 3, 20, 200])
def test_near_copies_keep_their_text_at_every_size_of_a_site(spark, size):
    article = "\r\n\r\n".join(words(30, 900 + i) for i in range(6))
    rows = [(i, f"Menu\r\n{words(40, i)}\r\n \t\r\n{words(20, 5000 + i)}\nAbout us", "site") for i in range(max(0, size - 2))]
    rows += [(1000 + i, f"Menu\r\n{article}\r\nversion {i}", "site") for i in range(2)]
    rows += [(2000, rows[-1][1], "site"), (2001, None, "site"), (2002, "\r\n \n", "site"), (2003, article, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in boilerplate.drop_repeated_lines(docs).collect()}
    assert found == plain_cleaning(rows)
    assert all(found[1000 + i].endswith(f"{article}\r\nversion {i}") for i in range(2))
    assert size < 3 or "Menu" not in "".join(t or "" for t in found.values())


def test_a_later_paragraph_of_a_license_is_enough(spark):
    later = {
        "mit": "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.",
        "bsd": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "apache": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "gpl": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    }
    docs = spark.createDataFrame([(k, f"{words(9, 1)} {t} {words(9, 2)}") for k, t in enumerate(later.values())], "doc_id long, text string")
    found = {r["doc_id"]: {s["label"] for s in r["spans"]} for r in licenses.scan(docs).collect()}
    assert found == {k: {label} for k, label in enumerate(later)}


def test_the_license_job_reports_places_and_labels(spark, tmp_path):
    texts = ["CC BY. All rights reserved; cc by", None, "GNU Lesser General Public License", "CC BY. All rights reserved; cc by"]
    spark.createDataFrame([(i % 3, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, licenses.document_licenses(spark, str(tmp_path)).collect()), key=str)
    copy = (0, 7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert found == [copy, copy, (1, 0, 0, None, None, "", "", 0.0), (2, 5, 1, 2, 2, "gpl", "gpl,lgpl", 1.0)]
