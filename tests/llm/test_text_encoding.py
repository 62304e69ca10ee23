"""Subword encoding, fill-in-the-middle examples and the filter audit against plain versions, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest

from wattlake.llm import jobs
from wattlake.llm.fill_in_middle import original_text, rearrange_texts
from wattlake.llm.filter_audit import adjacent_swaps, audit_filters
from wattlake.llm.subword_pieces import default_model, encode_texts

SCHEMA = "doc_id long, text string, source string, ids string, output string"


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random mixtures of words, white space, marks, sentinels and other scripts, with nulls and repeated rows."""
    pick = random.Random(7)
    bits = ["the", " river", "  ", "\t", "\n", "▁", "é", "é", "日本語", "😀", "\x00", "<s>", "<0x41>", " 12", "\xa0", "Ab", " QUIET", "#"]
    texts = [None, "", " ", "\n\n", "▁", "a" * 3000, "x y <P> z " * 3, "one two three", "one two three"]
    texts += ["".join(pick.choices(bits, k=pick.randint(1, 80))) for _ in range(150)]
    texts += [" ".join(pick.choices(["plain", "words", "that", "a", "town", "Reads", "BIG"] + [f"w{k}" for k in range(90)], k=n))
              for n in [*range(30, 130, 2), 20_000]]
    found = [(k, text, pick.choice(["a", "b", None]), "clash", "clash") for k, text in enumerate(texts)]
    return [*found, found[7], (None, "no id", "b", None, None), (None, "no id", "b", None, None), (None, None, "a", None, None)]


def test_encoding_equals_the_library(spark, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=default_model())
    found = encode_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), ["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode(r.row.text or "")
        assert r.decoded == library.decode(r.ids) and r.agrees


def plain_example(doc_id: int, text: str) -> tuple:
    """The expected example of a text, cut by a regular expression."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = sha(f"42:{doc_id}")
    one, other, changed, suffix_first = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or changed % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if suffix_first % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_and_give_the_text_back(spark, rows):
    made = rearrange_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), ["doc_id", "text"])
    found = made.withColumn("restored", original_text("output", "form")).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.restored == (r.row.text or "")
        assert r.output_sha256 == sha(r.output)
        if r.row.doc_id is not None:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_example(r.row.doc_id, r.row.text or "")


def plain_audit(rows: list[tuple], labels: dict) -> set[tuple]:
    """Apply the filters one after another in every order."""
    lowest: dict = {}
    for i, text, *_ in rows:
        i, text = (1 << 63) if i is None else i, text or ""
        lowest[text] = min(lowest.get(text, i), i)
    parts: dict = {}
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": lowest[text] < ((1 << 63) if i is None else i)}
        parts.setdefault(source or "", []).append((fails, *labels.get(i, (0, 0))))
    found = set()
    for part, docs in parts.items():
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for k, name in enumerate(order):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                total[name] += len(gone)
                steps.append((name, (part, order, k + 1, len(left), len(gone), sum(d[0][name] for d in docs) - len(gone),
                                     sum(d[0][name] and sum(d[0].values()) == 1 for d in docs),
                                     sum(d[1] for d in gone), sum(d[2] for d in gone))))
        found |= {(*step, total[name]) for name, step in steps}
    return found


def test_audit_matches_filters_run_in_every_order(spark, rows):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)}
    table = [(i, int(good), int(toxic)) for i, (good, toxic) in labels.items()] + [(0, 0, None), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(3),
                          spark.createDataFrame(table, "doc_id long, quality int, toxic int")).collect()
    expected = plain_audit(rows, labels)
    assert len(found) == len(expected) == 3 * 120 * 5
    assert {tuple(r) for r in found} == expected


def test_adjacent_swaps_reach_every_order():
    order, seen = list("ABCD"), {"ABCD"}
    for level in adjacent_swaps(4):
        order[level:level + 2] = reversed(order[level:level + 2])
        seen.add("".join(order))
    assert len(seen) == 24


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [encode_texts(empty).count(), rearrange_texts(empty).count(), audit_filters(empty, labels).count()] == [0, 0, 0]


def test_jobs_give_digests_of_every_document(spark, small_dir):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=default_model())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    encoded = {r.doc_id: r for r in jobs.subword_encoding(spark, small_dir).collect()}
    examples = {r.doc_id: r for r in jobs.fill_in_middle(spark, small_dir).collect()}
    assert encoded.keys() == examples.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text)
        assert encoded[i][1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)), True)
        *cut, output = plain_example(i, text)
        assert examples[i][1:] == (*cut, sha(output), sha(text))
