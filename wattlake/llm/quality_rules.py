"""Judge text quality by rules that vote, weighted by how accurate each proves to be.

A filter that wants every rule to pass throws away good documents whenever one rule errs.  Here a rule votes
good or bad, or abstains where it cannot tell.  Expectation-maximisation over all documents estimates, without
labels, how often each rule votes which way on good and on bad documents, and a document stays if the
posterior probability of being good is at least one half.

Everything is DataFrame operations.  Documents with equal votes count as one pattern, so the estimation runs
over a table whose size depends only on the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import numbered_texts
from wattlake.settings import checkpoint_dir

GOOD, BAD, ABSTAIN = 1, 0, -1
ROUNDS = 50

_WORD = r"[^\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...) of every document.

    A null or empty text has zeros.  n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words counts the words in 3-word windows that occur at least twice in the text; n_distinct
    counts distinct words, n_capitals upper-case letters and n_marks characters that are no letter, digit or
    white space.
    """
    # Sorted window hashes have their equals beside them: n log n steps for a text of n words.
    window = F.transform("words", lambda word, at: F.struct(
        F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("hash"), at.alias("at")))
    return (numbered_texts(docs, keep)
            .withColumn("words", F.array_remove(F.split(F.translate("text", "\t\n\x0b\f\r", " " * 5), " "), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)))
            .withColumn("windows", F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))))
            .withColumn("twins", F.filter("windows", lambda own, at: F.coalesce(
                (own["hash"] == F.get("windows", at + 1)["hash"]) | (own["hash"] == F.get("windows", at - 1)["hash"]),
                own["hash"] == F.get("windows", at + 1)["hash"], own["hash"] == F.get("windows", at - 1)["hash"],
                F.lit(False))))
            .withColumn("repeated", F.array_distinct(F.flatten(F.transform(
                "twins", lambda own: F.array(own["at"], own["at"] + 1, own["at"] + 2)))))
            .select("row", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.size("repeated").cast("long").alias("n_repeat_words"),
                    F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
                    F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                    F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks")))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The votes of each rule over the columns of `text_statistics`; texts without words get no good vote."""
    length = _share("word_chars", "n_words")
    some = F.col("n_words") > 0

    def at_most(part: str, whole: str, good: float, bad: float) -> Column:
        return _vote(some & (_share(part, whole) <= good), _share(part, whole) > bad)

    return {
        "word_length": _vote(length.between(3, 9), (length < 2) | (length > 15)),
        "symbols": at_most("n_symbols", "n_words", 0.02, 0.1),
        "marks": at_most("n_marks", "n_words", 0.4, 0.8),
        "capitals": at_most("n_capitals", "word_chars", 0.1, 0.25),
        "repeated_lines": at_most("n_dup_lines", "n_words", 0, 0.03),
        "repeated_words": at_most("n_repeat_words", "n_words", 0.2, 0.4),
        "variety": _vote(some & (_share("n_distinct", "n_words") >= 0.5), _share("n_distinct", "n_words") < 0.3),
    }


def estimate_accuracies(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict]]:
    """Share of good documents, and for each rule the log-likelihood ratio good : bad of each vote.

    `patterns` lists the distinct vote combinations with their number of documents.  The first posterior is
    the share of good votes; add-one counts keep every probability above zero.  No rule is ever taken to be
    worse than chance, so that the two kinds of documents cannot change places.
    """
    posterior = {}
    for votes, _ in patterns:
        cast = [v for v in votes if v != ABSTAIN]
        posterior[votes] = (sum(cast) + 1) / (len(cast) + 2)
    prior, ratios = 0.5, []
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        good = sum(n * posterior[v] for v, n in patterns)
        prior = (good + 1) / (total + 2)
        ratios = []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            counts = {vote: [1.0, 1.0] for vote in (GOOD, BAD, ABSTAIN)}
            for votes, n in patterns:
                counts[votes[rule]][0] += n * posterior[votes]
                counts[votes[rule]][1] += n * (1 - posterior[votes])
            ratios.append({vote: math.log(g / (good + 3)) - math.log(b / (total - good + 3))
                           for vote, (g, b) in counts.items()})
            ratios[-1][BAD] = min(ratios[-1][BAD], 0.0)
            ratios[-1][GOOD] = max(ratios[-1][GOOD], 0.0)
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(r[v] for r, v in zip(ratios, votes, strict=True))
            posterior[votes] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
    return prior, ratios


def judge_quality(statistics: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add `votes` (a struct with a column for each rule) and `quality`, the posterior of being good.

    An empty table gives an empty result.
    """
    rules = rules or rule_votes()
    checkpoint_dir(statistics.sparkSession)
    # the statistics are a few numbers for each text and serve twice
    voted = statistics.withColumn("votes", F.struct(*[vote.alias(name) for name, vote in rules.items()])).checkpoint()
    # at most 3 ** (number of rules) rows
    counted = voted.groupBy("votes").count().collect()
    prior, ratios = estimate_accuracies(sorted((tuple(r["votes"]), r["count"]) for r in counted))
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, ratio in zip(rules, ratios, strict=False):
        vote = F.col(f"votes.{name}")
        odds = odds + F.when(vote == GOOD, ratio[GOOD]).when(vote == BAD, ratio[BAD]).otherwise(ratio[ABSTAIN])
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
