"""Removal of repeated passages and substrings, near duplicates and benchmark passages against plain loops.

All texts are made up from random words.
"""

from __future__ import annotations

import random
import re

import pytest

from wattlake.llm.near_duplicates import near_duplicate_groups
from wattlake.llm.positional_index import build_postings, find_passages, phrases_of, proximity_matches
from wattlake.llm.repeated_substrings import GROUP_BYTES, remove_repeated_substrings
from wattlake.llm.repeated_windows import remove_repeated_windows

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, n_words int"


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repeats within a text and odd texts."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 7))) for _ in range(150)]

    def text(n: int) -> str:
        return "".join(w + pick.choice([" ", " ", "\n", "\t "]) for w in pick.choices(vocabulary, k=n))

    passage, base = text(45), pick.choices(vocabulary, k=200)
    texts = [None, "", "   ", "one", "one", "One two", "a " * 300, "a " * 80, "x\x00y " + passage, text(5000) + passage]
    texts += [" ".join(base)] * 3
    for edits in (1, 2, 4, 6, 9, 14):
        near = list(base)
        for at in pick.sample(range(200), edits):
            near[at] = pick.choice(vocabulary).upper()
        texts.append(" ".join(near))
    texts += [text(pick.randint(1, 120)) + (passage if k % 4 == 0 else "") + text(30) for k in range(30)]
    texts.append(passage + text(20) + passage)
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(i, t, "clash", 1) for i, t in zip(order, texts, strict=True)]


def test_repeated_windows_match_plain_loop(spark, rows):
    seen: dict = {}
    for i, text, *_ in sorted(rows):
        found = words(text)
        for p in range(len(found) - 19):
            seen.setdefault(tuple(found[p:p + 20]), (i, p))
    expected = {}
    for i, text, *_ in rows:
        found = words(text)
        gone = {q for p in range(len(found) - 19) if seen[tuple(found[p:p + 20])] < (i, p) for q in range(p, p + 20)}
        expected[i] = (len(found), len(gone), b" ".join(w for q, w in enumerate(found) if q not in gone).decode())
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_windows(docs).collect()}
    assert result == expected
    assert sum(x[1] for x in expected.values()) > 500

    written = {r.doc_id: r for r in remove_repeated_windows(docs, as_written=True).collect()}
    for i, text, *_ in rows:
        assert words(written[i].kept_text) == words(expected[i][2])
        if not written[i].n_removed:
            assert written[i].kept_text == (text or "")


@pytest.mark.parametrize("group_bytes", [0, 400, GROUP_BYTES])
def test_repeated_substrings_match_plain_loop(spark, rows, group_bytes):
    first: dict = {}
    expected = {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone.update(range(p, p + 50))
        spans = sum(p - 1 not in gone for p in gone)
        expected[i] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_substrings(docs, group_bytes=group_bytes).collect()}
    assert result == expected


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        found = [w.lower() for w in words(text)]
        sets[i] = {tuple(found[p:p + 5]) for p in range(max(min(1, len(found)), len(found) - 4))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert result == {i: (len(sets[i]), group[i]) for i in sets}


def test_passages_match_plain_search(spark, rows):
    term = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    terms = lambda text: term.findall((text or "").lower().encode())
    texts = {i: t for i, t, *_ in rows}
    long_text = max((t or "" for t in texts.values()), key=len)
    items = [(10, " ".join(long_text.split()[40:75])), (9, "one"), (8, None), (7, "never-seen words"), (6, "ONE two")]
    windows: dict = {}
    for item, text in items:
        found = terms(text)
        for p in range(max(min(1, len(found)), len(found) - 9)):
            windows.setdefault(tuple(found[p:p + 10]), set()).add(str(item))
    expected = {}
    for i, text in texts.items():
        found, hit, names = terms(text), set(), set()
        for window, owners in windows.items():
            for p in range(len(found) - len(window) + 1):
                if tuple(found[p:p + len(window)]) == window:
                    hit.update(range(p, p + len(window)))
                    names |= owners
        expected[i] = (len(found), len(hit), sorted(names))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert all(r.clean_text == (texts[r.doc_id] or "") for r in found if not r.n_hit)
    assert all(len(terms(r.clean_text)) == r.n_words - r.n_hit for r in found)


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "red a b blue"), (2, "blue c red"), (3, "red x y z blue")], "id long, text string")
    import numpy as np

    hashes = np.sort(phrases_of(["red", "blue"], ["1", "2"]).terms[:, 0])
    found = proximity_matches(build_postings(docs, hashes), 0, 1, 3).collect()
    assert {(r.id, abs(r.place - r.other)) for r in found} == {(1, 3), (2, 2)}


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_substrings, near_duplicate_groups])
def test_empty_tables_and_repeated_rows(spark, operator):
    empty = spark.createDataFrame([], SCHEMA)
    assert operator(empty).count() == 0
    text = "some words that are long enough to be seen as a passage of more than fifty bytes"
    same = spark.createDataFrame([(1, text, None, None), (1, text, None, None), (None, text, None, None), (None, None, None, None)], SCHEMA)
    assert operator(same).count() == 4
