"""Context-tree weighting over bytes: a language model that mixes contexts of every length.

Each byte is predicted as eight binary decisions.  For every context of up to `DEPTH` bytes before it, each
decision has a node that counts zeros and ones and predicts with the Krichevsky-Trofimov estimator.  A node
weighs its own estimate against the product of its longer contexts by how well either would have coded the
training text, so the mixture needs no tuning and adapts the context length to what the text supports.

Counting runs over all training texts.  Nodes are then weighed from the longest contexts to the shortest;
those whose contexts end in the same bytes lie in one partition.  The bytes to be scored are counted with them
and meet the nodes of their long contexts there, so no task ever needs the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import Texts, text_blocks
from wattlake.llm.corpus import map_blocks

DEPTH = 5
#: Contexts are gathered by their latest bytes, of which there are at most 256 ** SPLIT.
SPLIT = 2

_HALF = np.log(0.5)


def byte_grams(texts: Texts) -> np.ndarray:
    """Every byte of the lower-cased texts and the end of each, as a number of the byte and DEPTH before it.

    The lowest eight bits are the byte itself, the next the byte before it, and so on; zeros stand before a
    text and for its end.
    """
    n, docs = len(texts.data), len(texts)
    end = texts.offsets[1:] + np.arange(docs)
    symbol = np.zeros(n + docs, np.uint64)
    inside = np.ones(n + docs, bool)
    inside[end] = False
    lower = np.arange(256, dtype=np.uint64)
    lower[0x41:0x5B] += 0x20
    symbol[inside] = lower[texts.data]
    place = np.arange(n + docs) - np.repeat(texts.offsets[:-1] + np.arange(docs), texts.sizes + 1)
    gram = symbol.copy()
    for back in range(1, DEPTH + 1):
        before = np.zeros_like(symbol)
        before[back:] = symbol[:-back]
        before[place < back] = 0
        gram |= before << np.uint64(8 * back)
    return gram


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over all texts; a gram can have several rows, whose n add up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, block in text_blocks(batches):
            found, n = np.unique(byte_grams(block), return_counts=True)
            grams, counts = _summed(np.concatenate([grams, found]), np.concatenate([counts, n]))
            if len(grams) > 1 << 21:
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])
                grams, counts = grams[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return map_blocks(texts.select("text"), count, "gram long, n long")


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and the sum of each column of values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *[np.add.reduceat(v[order], first) for v in values]


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up so that small arguments are exact to ten digits."""
    x = x.astype(float)
    shift = np.zeros_like(x)
    for _ in range(7):
        small = x < 7
        shift[small] += np.log(x[small])
        x = np.where(small, x + 1, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - shift


def decision_nodes(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, zeros, ones) of the longest contexts: a node is a context and the bits of the byte so far."""
    context, byte = grams >> np.uint64(8), grams & np.uint64(255)
    nodes, zeros, ones = [], [], []
    for bit in range(8):
        path = (np.uint64(1) << np.uint64(bit)) | (byte >> np.uint64(8 - bit))
        one = (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1
        found = _summed((context << np.uint64(8)) | path, np.where(one, 0, n), np.where(one, n, 0))
        nodes.append(found[0])
        zeros.append(found[1])
        ones.append(found[2])
    return _summed(np.concatenate(nodes), np.concatenate(zeros), np.concatenate(ones))


def weigh(nodes, zeros, ones, longer, depth: int, least: int):
    """Weigh the nodes of contexts of `depth` bytes down to those of `least` bytes.

    `longer` is the log-probability under the longer contexts of each node, None for the longest.  Returns the
    levels (depth, nodes in order, chance of a one, weight of that estimate) and the sums for the next one.
    """
    found = []
    while True:
        own = _log_estimate(zeros, ones)
        odds = np.full(len(own), 30.0) if longer is None else np.clip(own - longer, -30, 30)
        total = own if longer is None else np.logaddexp(own, longer) + _HALF
        found.append((depth, nodes, (ones + 0.5) / (zeros + ones + 1), 1 / (1 + np.exp(-odds))))
        if depth == 0:
            return found, None
        # the oldest byte of the context goes
        parent = nodes & np.uint64((1 << (8 * depth)) - 1)
        nodes, zeros, ones, longer = _summed(parent, zeros, ones, total)
        depth -= 1
        if depth < least:
            return found, (nodes, zeros, ones, longer)


def bit_chances(levels: list[tuple], grams: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Chance of each of the eight bits of every gram's byte, mixed over levels that go from long to short contexts.

    `longer` is that under still longer contexts.  NaN stands for contexts that were never seen, which leave
    the decision to the longest one that was.
    """
    context, byte = grams >> np.uint64(8), grams & np.uint64(255)
    chances = longer.astype(float)
    for bit in range(8):
        path = (np.uint64(1) << np.uint64(bit)) | (byte >> np.uint64(8 - bit))
        one = (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1
        for depth, nodes, chance, weight in levels:
            if not len(nodes):
                continue
            node = ((context & np.uint64((1 << (8 * depth)) - 1)) << np.uint64(8)) | path
            at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            known = np.flatnonzero(nodes[at] == node)
            at, beyond = at[known], chances[known, bit]
            own = np.where(one[known], chance[at], 1 - chance[at])
            chances[known, bit] = np.where(np.isnan(beyond), own, weight[at] * own + (1 - weight[at]) * beyond)
    return chances


def _columns(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> list[np.ndarray]:
    parts = list(batches)
    return [np.concatenate([b.column(c).to_numpy() for b in parts]) if parts else np.zeros(0, np.int64) for c in names]


#: Rows of a gram have its count and the eight chances under long contexts; those of a node, which go on to the
#: short contexts, have the count 0 and its zeros, ones and log-probability.
_WEIGHED = "key long, n long, numbers binary"


def _packed(keys: np.ndarray, n: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """One row for each key with its row of `numbers` as bytes."""
    width = numbers.shape[1] * numbers.itemsize
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * np.int32(width)
    data = pa.py_buffer(np.ascontiguousarray(numbers))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(n), pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), data])],
        ["key", "n", "numbers"])


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    begin = column.offset * width
    return np.frombuffer(column.buffers()[2], kind)[begin:begin + len(column) * width].reshape(-1, width)


def _weigh_long_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh the contexts of more than SPLIT bytes and look up the grams that are wanted."""
    grams, n, wanted = _columns(batches, ("gram", "n", "wanted"))
    grams, trained = grams.view(np.uint64), n > 0
    levels, (nodes, zeros, ones, longer) = weigh(*decision_nodes(grams[trained], n[trained]), None, DEPTH, SPLIT + 1)
    if len(nodes):
        yield _packed(nodes, np.zeros(len(nodes), np.int64), np.stack([zeros, ones, longer], axis=1).astype(float))
    asked = np.flatnonzero(wanted)
    asked = asked[np.argsort(grams[asked])]
    for start in range(0, len(asked), _GRAMS_AT_ONCE):
        part = asked[start:start + _GRAMS_AT_ONCE]
        chances = bit_chances(levels, grams[part], np.full((len(part), 8), np.nan))
        yield _packed(grams[part], wanted[part], chances.astype(np.float32))


_GRAMS_AT_ONCE = 1 << 17


class GramChances:
    """The probability of each byte of some texts after the bytes before it, learned from all training texts.

    `grams` has the columns key and n: every distinct gram of the texts and how often it occurs.
    """

    def __init__(self, training: DataFrame, wanted: DataFrame):
        """`training` has a column text, `wanted` is what count_grams returns."""
        none = F.lit(0).cast("long")
        latest = F.shiftright("gram", 8).bitwiseAND((1 << (8 * SPLIT)) - 1).alias("latest")
        counted = (count_grams(training).select(latest, "gram", "n", none.alias("wanted"))
                   .union(wanted.select(latest, "gram", none, "n")).repartition("latest")
                   .groupBy("latest", "gram").agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted")))
        weighed = map_blocks(counted.select("gram", "n", "wanted"), _weigh_long_contexts, _WEIGHED).checkpoint()
        self.grams = weighed.where("n > 0")
        # contexts of SPLIT bytes: there are at most 256 ** (SPLIT + 1) nodes, however long the texts
        short = weighed.where("n = 0").select("key", "numbers").toArrow().combine_chunks()
        self._levels = []
        if len(short):
            rows = short.to_batches()[0]
            zeros, ones, longer = _unpacked(rows.column("numbers"), np.float64, 3).T
            nodes = rows.column("key").to_numpy().view(np.uint64)
            self._levels = weigh(*_summed(nodes, zeros, ones, longer), SPLIT, 0)[0]

    def of(self, grams: DataFrame) -> DataFrame:
        """(gram, chance): log10 of the probability of some rows of `grams`; without training, all bits are even."""
        levels = self._levels

        def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                if len(rows):
                    longer = _unpacked(rows.column("numbers"), np.float32, 8)
                    chances = bit_chances(levels, rows.column("key").to_numpy().view(np.uint64), longer)
                    total = np.log10(np.clip(np.where(np.isnan(chances), 0.5, chances), 1e-12, 1)).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(total)], ["gram", "chance"])

        return map_blocks(grams, finish, "gram long, chance double")
