"""Audit how document filters interact: what each removes in every order in which they could run.

One pass over the documents notes which filters each fails.  All later work is on counts: for every part of the
corpus, the documents with equal failures become one number, and a decision diagram holds these numbers.  Each level
of the diagram asks about one filter, in the order in which the filters run, and each node knows how many documents
reach it.  On the path on which every filter passes, the documents that leave at a level are those that its filter
removes.  Swapping two adjacent levels gives the diagram of the next order, until all orders have been read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import numbered_texts
from wattlake.settings import checkpoint_dir

_WORD = r"[^\x20\x09-\x0D]+"

Counts = tuple[int, ...]


def text_failures(text: str = "text") -> dict[str, Column]:
    """Plain filters on a text without nulls, as conditions of failure: few words, few distinct words, many
    capitals (A-Z), symbols."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": F.col(text).rlike("[#$%&*|]"),
    }


class Diagram:
    """A decision diagram over equally many yes-no questions on every path, one to a level.

    A node is its number of documents (a vector: all, good, toxic), the node for documents that pass its filter and
    the node for those that fail.  Equal nodes are one object, and `order` names the filter of each level.
    """

    def __init__(self, order: str, counts: dict[int, Counts], width: int):
        """`counts` gives the documents for a mask in which bit k is set if they fail filter order[k]."""
        self.order = order
        self._nodes: dict = {}
        self._none = (0,) * width
        self.root = self._built(counts, 0, 0)

    def _built(self, counts: dict[int, Counts], level: int, mask: int):
        if level == len(self.order):
            return self._node(counts.get(mask, self._none), None, None)
        return self._joined(self._built(counts, level + 1, mask), self._built(counts, level + 1, mask | 1 << level))

    def _node(self, count: Counts, passed, failed):
        return self._nodes.setdefault((count, id(passed), id(failed)), (count, passed, failed))

    def _joined(self, passed, failed):
        return self._node(tuple(a + b for a, b in zip(passed[0], failed[0], strict=True)), passed, failed)

    def swap(self, level: int) -> None:
        """Let the filters of this level and the next change places; only nodes of these levels and above are new."""
        done: dict[int, tuple] = {}

        def swapped(node, above: int):
            if id(node) not in done:
                _, passed, failed = node
                if above:
                    done[id(node)] = self._joined(swapped(passed, above - 1), swapped(failed, above - 1))
                else:
                    done[id(node)] = self._joined(self._joined(passed[1], failed[1]), self._joined(passed[2], failed[2]))
            return done[id(node)]

        self.root = swapped(self.root, level)
        a, b = self.order[level:level + 2]
        self.order = self.order[:level] + b + a + self.order[level + 2:]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """(filter, documents kept, documents removed) along the path on which all filters pass."""
        node = self.root
        for name in self.order:
            _, passed, failed = node
            yield name, passed[0], failed[0]
            node = passed

    def only_failing(self, name: str) -> Counts:
        """Documents that fail this filter and no other."""
        node = self.root
        for own in self.order:
            node = node[2] if own == name else node[1]
        return node[0]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after another, so that n filters take every order once."""
    if n < 2:
        return
    inner, down = adjacent_swaps(n - 1), True
    while True:
        # the last filter travels through all places, then the others take their next order
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        level = next(inner, None)
        if level is None:
            return
        yield level + down
        down = not down


def audit_orders(counts: dict[int, Counts], filters: str, width: int) -> list[tuple]:
    """(order, step, kept, removed, redundant, only this filter's, Shapley sum) for all orders of the filters.

    All but the first two are numbers of documents; kept and removed are vectors.
    """
    diagram, orders, fails, alone = Diagram(filters, counts, width), {}, {}, {}
    swaps = adjacent_swaps(len(filters))
    while True:
        steps = orders[diagram.order] = list(diagram.steps())
        first = diagram.order[0]
        if first not in fails:  # nothing has been removed before the first level
            fails[first], alone[first] = steps[0][2][0], diagram.only_failing(first)[0]
        level = next(swaps, None)
        if level is None:
            break
        diagram.swap(level)
    shapley = dict.fromkeys(filters, 0)
    for steps in orders.values():
        for name, _, removed in steps:
            shapley[name] += removed[0]
    return [(order, k + 1, kept, removed, fails[name] - removed[0], alone[name], shapley[name])
            for order in map("".join, permutations(filters)) for k, (name, kept, removed) in enumerate(orders[order])]


_AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def audit_filters(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None, part: str = "source",
                  repeated: str = "E") -> DataFrame:
    """For every part of the corpus, every order of the filters and every step: documents kept, removed here,
    removed before although they fail here too, and failing only this filter.

    `failures` maps one-letter names to conditions on the column `text`; null texts count as empty.  The filter named
    `repeated` is added: a document fails it if one with a smaller id, in any part, has the same text.  Rows with the
    same id and text do not fail it because of each other; a null id counts as the largest.  good_lost and toxic_lost
    count removed documents labelled quality = 1 and toxic = 1; if a document has several labels, one is enough.
    shapley sums what the filter removes over all orders.  A null part is an empty string.
    """
    failures = failures or text_failures()
    filters = "".join([*failures, repeated])
    if len(filters) != len(failures) + 1 or factorial(len(filters)) > 5040:
        raise ValueError("filters need names of one letter, and at most seven can take all orders")
    marked = docs.withColumn("part", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")))
    mask = sum((F.when(F.coalesce(fails, F.lit(False)), 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0))
    checkpoint_dir(docs.sparkSession)
    # a few bytes for each text, stored as they serve twice
    texts = (numbered_texts(marked, ["part"])
             .select("id", F.col("row.part").alias("part"), F.sha2("text", 256).alias("digest"), mask.alias("mask")).checkpoint())
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    first = texts.groupBy("digest").agg(F.min("id").alias("id")).withColumn("new", F.lit(True))
    failed = F.col("mask") + F.when(F.col("new"), 0).otherwise(1 << len(failures))
    counted = (texts.join(first, ["id", "digest"], "left").join(judged, "id", "left")
               .groupBy("part", failed.alias("mask"))
               .agg(F.count("*").alias("n"), F.count("good").alias("good"), F.count("toxic").alias("toxic")))

    def audited(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {mask: (n, good, toxic) for mask, n, good, toxic in rows[["mask", "n", "good", "toxic"]].itertuples(index=False)}
        return pd.DataFrame([
            (rows["part"].iloc[0], order, step, kept[0], removed[0], redundant, alone, removed[1], removed[2], shapley)
            for order, step, kept, removed, redundant, alone, shapley in audit_orders(counts, filters, 3)])

    # at most 2 ** (number of filters) rows for each part
    return counted.groupBy("part").applyInPandas(audited, _AUDIT)
