"""Text models, mixing and quality rules on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from wattlake.llm.context_tree import GramChances
from wattlake.llm.passage_quality import fit_quality, score_quality
from wattlake.llm.quality_rules import estimate_accuracies, judge_quality, text_statistics
from wattlake.llm.source_mixing import mix_sources, sized_documents, target_words
from wattlake.llm.text_scores import score_texts
from wattlake.llm.toxicity import fit_toxicity, score_toxicity
from wattlake.llm.url_filter import judge_urls

PLAIN = "the river ran past a quiet town where people met to trade bread cloth and news of far places".split()


def sentence(pick: random.Random, n: int) -> str:
    return " ".join(pick.choices(PLAIN, k=n))


def test_toxicity_on_unseen_documents(spark):
    pick = random.Random(1)
    rows = [(i, sentence(pick, 40) + (" you wretched fool " if i % 4 == 0 else " ") + sentence(pick, 40), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:300]], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows[300:])
    assert 0 <= scores[900] == scores[901] <= 1
    none = fit_toxicity(docs, labels.where("false"))
    assert {r.score for r in score_toxicity(docs, none).collect()} == {0.5}


def test_quality_finds_single_bad_passages(spark):
    pick = random.Random(2)
    junk = " ".join(w.upper() + "!!" for w in pick.choices(PLAIN, k=70))
    rows = [(i, sentence(pick, 150) + " " + (junk if i % 3 == 0 else sentence(pick, 70)), int(i % 3 != 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:200]], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows[200:])
    assert 0 <= scores[900] <= 1


def test_context_tree_is_a_distribution_and_learns(spark):
    pick = random.Random(3)
    docs = spark.createDataFrame([(i, sentence(pick, 60)) for i in range(60)], "doc_id long, text string")
    texts = spark.createDataFrame([(100, sentence(pick, 60)), (101, "".join(pick.choices("qxzjk#", k=300)))], docs.schema)
    known, noise = (r.score for r in score_texts(texts, docs).orderBy("doc_id").collect())
    assert known > noise
    # the chances of all bytes after one context add up to one
    context = int.from_bytes(b"quiet", "big")
    after = spark.createDataFrame([((context << 8) | b, 1) for b in range(256)], "gram long, n long")
    chances = GramChances(docs, after)
    found = chances.of(chances.grams).collect()
    assert len(found) == 256 and sum(10 ** r.chance for r in found) == pytest.approx(1, abs=0.01)


def plain_tree_scores(training: list[str], texts: list[str]) -> list[float]:
    """log10 probabilities by the definition of context-tree weighting, one decision after another."""
    def decisions(text: str):
        data = bytes(5) + text.lower().encode() + b"\0"
        for at in range(5, len(data)):
            for bit in range(8):
                path = (1 << bit) | (data[at] >> (8 - bit))
                yield [(data[at - depth:at], path) for depth in range(6)], (data[at] >> (7 - bit)) & 1

    counts: dict = {}
    for text in training:
        for nodes, one in decisions(text):
            for node in nodes:
                counts.setdefault(node, [0, 0])[one] += 1
    longer: Counter = Counter()
    share = {}
    for node in sorted(counts, key=lambda node: -len(node[0])):
        a, b = counts[node]
        own = total = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(node[0]) < 5:
            total = np.logaddexp(own, longer[node]) + math.log(0.5)
        share[node] = 1 / (1 + math.exp(-30 if len(node[0]) == 5 else -min(30, max(-30, own - longer[node]))))
        if node[0]:
            longer[node[0][1:], node[1]] += total
    scores = []
    for text in texts:
        score = 0.0
        for nodes, one in decisions(text):
            chance, rest, last = 0.0, 1.0, 0.5
            for node in nodes:
                if node not in counts:
                    break
                last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                chance, rest = chance + rest * share[node] * last, rest * (1 - share[node])
            chance += rest * last
            score += math.log10(chance if one else 1 - chance)
        scores.append(score)
    return scores


@pytest.mark.parametrize("frequent", [0, 500, 1 << 22])
def test_context_tree_scores_use_every_trained_context(spark, frequent):
    pick = random.Random(6)
    texts = ["".join(pick.choices("abcdeé ", k=pick.randint(0, 90))) + sentence(pick, 12) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scores = {r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id < 120"), frequent_grams=frequent).collect()}
    assert [scores[i] for i in range(150)] == pytest.approx(plain_tree_scores(texts[:120], texts), rel=1e-4)


def test_word_scores_match_plain_counts(spark):
    rows = [(1, "A b a"), (2, "b c"), (3, None), (3, None), (4, "a d D"), (4, "a d D")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = score_texts(docs, docs.where("doc_id < 4")).collect()
    counts = Counter(w for i, t in rows if i < 4 for w in [*(t or "").lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert len(result) == len(rows)
    for r in result:
        tokens = [*(dict(rows)[r.doc_id] or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base)


def test_mix_reaches_targets(spark):
    pick = random.Random(4)
    rows = [(i, sentence(pick, pick.randint(0, 90)), pick.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = mix_sources(sized_documents(docs, keep=["doc_id"])).collect()
    assert len(result) == len(rows)
    for source in {r.source for r in result}:
        own = [r for r in result if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 256
    assert all(r.taken <= 3 * r.size for r in result)
    again = mix_sources(sized_documents(docs.repartition(7), keep=["doc_id"])).collect()
    assert {r.row.doc_id: r.taken for r in again} == {r.row.doc_id: r.taken for r in result}


def test_targets_share_what_small_sources_leave():
    targets = target_words({"a": 100, "b": 10, "c": 90, "d": 0}, {"a": 1, "b": 2, "c": 1, "d": 3})
    assert targets == {"a": 85.0, "b": 30, "c": 85.0, "d": 0.0}


def test_text_statistics_and_votes(spark):
    pick = random.Random(5)
    good = [" ".join(dict.fromkeys(f"{a}{b}" for a, b in zip(pick.choices(PLAIN, k=80), pick.choices(PLAIN, k=80), strict=True))) for _ in range(60)]
    bad = [" ".join(f"{w}#$%" for w in pick.choices(PLAIN, k=80)) for _ in range(10)]
    odd = [None, "", "a b c a b c", "x\nx\n\ny"]
    docs = spark.createDataFrame(list(enumerate(good + bad + odd)), "doc_id long, text string")
    result = sorted(judge_quality(text_statistics(docs)).collect(), key=lambda r: r.row.doc_id)
    assert all(r.quality >= 0.5 for r in result[:60]) and all(r.quality < 0.5 for r in result[60:70])
    plain = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in result[70:]]
    assert plain == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (6, 6, 0, 0, 6), (3, 3, 0, 1, 0)]


def test_url_rules_and_models(spark):
    urls = [f"http://www.shop{i}.org/news/{i}" for i in range(40)] + [f"http://casino{i}.biz/win/{i}" for i in range(40)]
    odd = [None, "no scheme", "HTTP://Sub.Good.ORG?x", "http://good.org/a/b#c", "http://mygood.org/a/", "http://news.info/news/7", "http://casino.info/win/9"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = sorted(judge_urls(pages, [f"shop{i}.org/" for i in range(40)] + ["good.org/a/"], ["biz/", "good.org/"]).collect())
    assert [(r.host, r.path, r.rule) for r in found[80:85]] == [
        ("", "", None), ("", "", None), ("sub.good.org", "", None), ("good.org", "/a/b", "good.org/a/"), ("mygood.org", "/a/", None)]
    assert [r.verdict for r in found[85:]] == ["allow", "block"]


def test_small_sources_come_near_their_targets(spark):
    """Nine sources of ten words beside a large one."""
    rows = [(n, "ten words " * 5, f"small{n}") for n in range(9)] + [(100 + n, "word " * 700, "z") for n in range(40)] + [(500, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(sized_documents(docs, keep=["doc_id"])).collect()
    taken, target = {}, {r.source: r.target for r in mixed}
    for row in mixed:
        taken[row.source] = taken.get(row.source, 0) + row.taken
        assert row.taken <= 3 * row.size
    assert target["small0"] == 30
    for source, words in taken.items():
        assert abs(words - target[source]) <= max(4, 0.02 * target[source]), source


def test_a_rule_that_errs_at_random_loses_its_weight():
    """Three rules agree on what is bad; a fourth votes bad on a third of all documents, whatever they are."""
    patterns = [((1, 1, 1, 1), 600), ((1, 1, 1, 0), 300), ((0, 0, 0, 1), 67), ((0, 0, 0, 0), 33)]
    _, ratios = estimate_accuracies(patterns)
    assert ratios[0][0] < -3 and abs(ratios[3][0]) < 0.2
