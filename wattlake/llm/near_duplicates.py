"""Link documents whose word n-gram sets are similar, and group what is linked.

Two documents are linked if their sets of distinct n-grams have a Jaccard similarity of `percent` or more.
The join is exact: `segment_signatures` makes any two similar sets meet under a signature, the task in which they
meet discards pairs whose parity sketches differ too much for certain, and the n-grams of the others are compared.

Groups of copies never turn into all their pairs.  Equal sets count as one.  In a first pass every set tries
the partner that shares signatures with most other sets, usually the common origin of edited copies, and the one
that looks closest; only sets that are still in different groups afterwards are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wattlake.llm.arrays import (
    SPACED,
    Texts,
    distinct_pairs,
    mix,
    signed,
    text_blocks,
    whole_windows,
    window_hashes,
)
from wattlake.llm.components import connected_components
from wattlake.llm.corpus import map_blocks, maybe_among, met_elsewhere, numbered_texts
from wattlake.llm.segment_signatures import signatures
from wattlake.settings import checkpoint_dir

SHINGLE = 5
PERCENT = 80
#: Members of a signature that one comparison takes; larger groups are compared block by block.
BLOCK_MEMBERS = 4096
#: Bits of a sketch for each element of its set.
SKETCH_BITS = 2


def near_duplicate_groups(docs: DataFrame, keep: Sequence[str] = ("doc_id",), shingle: int = SHINGLE,
                          percent: int = PERCENT) -> DataFrame:
    """The columns `keep` of every document, then n_shingles, component_id and group.

    component_id is the smallest id that links lead to, the document's own included.  A text with fewer than
    `shingle` words forms a single n-gram; one without words has none, is linked with nothing and keeps its
    own id.  `group` tells groups apart even where ids repeat; it is null for texts without words.  Rows with equal texts are linked, also under one id; a null id counts as the largest.
    """
    checkpoint_dir(docs.sparkSession)
    texts, kept = numbered_texts(docs), numbered_texts(docs, keep)
    sized = map_blocks(kept, _sizes(shingle), StructType([*_SIZES, kept.schema["row"]]))
    sets = (map_blocks(texts, _sketches(shingle), StructType([*_SIZES, StructField("sketch", BinaryType())])).where("n > 0")
            .groupBy("set").agg(F.min(F.struct("id", "n", "sketch")).alias("first")).select("set", "first.*").checkpoint())

    signed_sets = map_blocks(texts, _signing(shingle, percent), "key long, id long")
    near = _distinct_groups(met_elsewhere(signed_sets, lambda other, own: other != own).distinct()
                            .withColumnRenamed("id", "set")).checkpoint()
    # how many sets each one meets, counted once for every signature
    shared = (near.join(near.groupBy("key").agg(F.count("*").alias("met")), "key")
              .groupBy("set").agg(F.sum("met").alias("met")))
    sets_met = sets.join(shared, "set").select("set", "n", "sketch", "met").checkpoint()

    def links(labels: DataFrame | None, in_full: bool) -> DataFrame:
        members = near.withColumn("label", F.col("set")) if labels is None else (
            near.join(labels, near["set"] == labels["id"], "left").select("key", "set", F.coalesce("component", "set").alias("label")))
        pairs = map_blocks(_compared_together(members, sets_met), _possible_pairs(percent, not in_full),
                           "a long, b long, met long, apart long")
        if not in_full:
            pairs = (pairs.groupBy("b").agg(F.array(F.max_by("a", F.struct("met", "a")), F.min_by("a", F.struct("apart", "a")))
                                            .alias("partners")).select(F.explode("partners").alias("a"), "b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return _verified(pairs, sets, texts, shingle, percent)

    linked = links(None, False).checkpoint()
    found = connected_components(linked.union(links(connected_components(linked), True)))
    groups = (sets.join(found, sets["set"] == found["id"], "left")
              .select("set", sets["id"], F.coalesce("component", "set").alias("component")))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "component").select("set", "component_id", F.col("component").alias("group"))
    return sized.join(named, "set", "left").select(
        "row.*", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), "group")


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, n-gram hash) of the distinct n-grams in order, each document's count and set hash."""
    words = texts.words(SPACED, lower=True)
    at = np.flatnonzero(whole_windows(words, length))
    owner, value = words.doc[at], window_hashes(words, length)[at]
    n_words = np.diff(words.first)
    for short in range(1, length):
        docs = np.flatnonzero(n_words == short)
        if len(docs):
            owner = np.concatenate([owner, docs])
            value = np.concatenate([value, window_hashes(words, short, seed=short)[words.first[docs]]])
    first = distinct_pairs(owner, value)
    owner, value = owner[first], value[first]
    sizes = np.bincount(owner, minlength=len(texts))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value))])
    ends = np.cumsum(sizes)
    return owner, value, sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))


def _parities(owner: np.ndarray, value: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bit field per set whose bits tell whether an odd number of elements fell on them.

    Each element that only one of two sets has changes one bit, so the fields differ in no more bits than
    the sets in elements.  The length is a power of two near SKETCH_BITS for every element.
    """
    bits = 1 << np.ceil(np.log2(np.maximum(64, sizes * SKETCH_BITS))).astype(np.int64)
    to = np.cumsum(bits)
    place = (to - bits)[owner] + (value & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=int(to[-1]) if len(to) else 0) & 1
    offsets = np.concatenate([[0], to // 8]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets),
                                                                 pa.py_buffer(np.packbits(odd.astype(bool)))])


_SIZES = [StructField(name, LongType()) for name in ("id", "n", "set")]


def _sizes(shingle: int):
    """(id, n, set, row): size and hash of each document's set."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            _, _, n, fingerprint = shingle_sets(block, shingle)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), pa.array(signed(fingerprint)),
                                              rows.column("row")], ["id", "n", "set", "row"])
    return sizes


def _sketches(shingle: int):
    """(id, n, set, sketch): the same with a parity field."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            owner, value, n, fingerprint = shingle_sets(block, shingle)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(n), pa.array(signed(fingerprint)), _parities(owner, value, n)], ["id", "n", "set", "sketch"])
    return sketches


def _signing(shingle: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            owner, value, sizes, fingerprint = shingle_sets(block, shingle)
            at, keys = signatures(owner, value, sizes, percent)
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(signed(fingerprint[at]))], ["key", "id"])
    return sign


def _distinct_groups(near: DataFrame) -> DataFrame:
    """Keep one of the signatures (key, set) that exactly the same sets share."""
    members = near.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("x"),
                                      F.bit_xor(F.xxhash64("set", F.lit(1))).alias("y"))
    return near.join(members.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _compared_together(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Sort the members of each signature together, those that meet most sets first; blocks of a large group meet pairwise.

    Signatures whose members all have one label are left out.  The sketches join last, so they are shuffled once.
    """
    groups = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low < high").select("key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks")))
    spread = (members.join(groups, "key").withColumn("own", F.pmod(F.xxhash64("set"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set", "label"))
    return (spread.join(sets, "set").select("key", "i", "j", "own", "set", "n", "sketch", "met", "label")
            .repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", F.desc("met"), "set"))


def parity_distance(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Number of bits in which two columns of parity fields differ; the longer field is folded."""
    sides = []
    for side in (left, right):
        offsets = np.frombuffer(side.buffers()[1], np.int32)[side.offset:side.offset + len(side) + 1]
        sides.append((np.frombuffer(side.buffers()[2], np.uint64), offsets[:-1] // 8, np.diff(offsets).astype(np.int64) // 8))
    (x, x_at, x_width), (y, y_at, y_width) = sides
    distance = np.zeros(len(left), np.int64)
    for widths in np.unique(x_width * (1 << 31) + y_width):
        wx, wy = int(widths >> 31), int(widths & ((1 << 31) - 1))
        low, rows = min(wx, wy), np.flatnonzero((x_width == wx) & (y_width == wy))
        for part in np.array_split(rows, 1 + len(rows) * max(wx, wy) // (1 << 20)):
            fields = [np.bitwise_xor.reduce(data[at[part][:, None] + np.arange(w)].reshape(len(part), -1, low), axis=1)
                      for data, at, w in ((x, x_at, wx), (y, y_at, wy))]
            distance[part] = np.bitwise_count(fields[0] ^ fields[1]).sum(axis=1)
    return distance


def _may_link(n_a: np.ndarray, n_b: np.ndarray, distance: np.ndarray, percent: int) -> np.ndarray:
    """False only where two sets of these sizes and differences are certainly not similar enough."""
    return distance * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _possible_pairs(percent: int, one_partner: bool):
    """Pairs (a, b) of different labels under one signature that the sketch cannot tell apart.

    `met` is that of a, `apart` the number of differences that the sketch shows.  With one_partner, each set b
    only names the first a.
    """
    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        key, i, j, own, sets, n, met, label = (
            rows.column(c).to_numpy() for c in ("key", "i", "j", "own", "set", "n", "met", "label"))
        sketches, found = rows.column("sketch"), []
        partner, distance = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        left, step = np.arange(len(rows)), 0
        while True:
            step += 1
            left = left[left + step < len(rows)]
            right = left + step
            together = (key[left] == key[right]) & (i[left] == i[right]) & (j[left] == j[right])
            left, right = left[together], right[together]
            if not len(left):
                break
            wanted = ((label[left] != label[right]) & ((i[left] == j[left]) | (own[left] != own[right]))
                      & _may_link(n[left], n[right], np.abs(n[left] - n[right]), percent))
            a, b = left[wanted], right[wanted]
            if len(a):
                apart = parity_distance(sketches.take(pa.array(a)), sketches.take(pa.array(b)))
                close = _may_link(n[a], n[b], apart, percent)
                a, b, apart = a[close], b[close], apart[close]
                partner[b], distance[b] = a, apart
                if not one_partner:
                    found.append(np.stack([sets[a], sets[b], met[a], apart]))
        if one_partner:
            b = np.flatnonzero(partner >= 0)
            a = partner[b]
            found = [np.stack([sets[a], sets[b], met[a], distance[b]])]
        pairs = np.unique(np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(column) for column in pairs], ["a", "b", "met", "apart"])

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            key, i, j = (rows.column(c).to_numpy() for c in ("key", "i", "j"))
            last = np.flatnonzero((key != key[-1]) | (i != i[-1]) | (j != j[-1])) if len(rows) else np.zeros(0)
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield compare(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield compare(rest)

    return compare_all


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked, by their n-grams themselves."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(shingle_sets(block, shingle)[3])), rows.column("text")], ["set", "text"])

    def linked(text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        found = []
        rows = pa.RecordBatch.from_arrays([text_a, text_b], ["a", "b"])
        for part, block in text_blocks(iter([rows]), "a"):
            for other_part, other in text_blocks(iter([part]), "b"):
                at = len(part) - len(other_part)
                mine = block if not at and len(part) == len(other_part) else None
                if mine is None:
                    mine = next(text_blocks(iter([other_part]), "a", 1 << 40))[1]
                a, b = shingle_sets(mine, shingle), shingle_sets(other, shingle)
                both = np.lexsort((value := np.concatenate([a[1], b[1]]), owner := np.concatenate([a[0], b[0]])))
                owner, value = owner[both], value[both]
                common = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (value[1:] == value[:-1])], minlength=len(other))
                found.append(100 * common >= percent * (a[2] + b[2] - common))
        return pa.array(np.concatenate(found) if found else np.zeros(0, bool))

    near = pairs.checkpoint()
    wanted = near.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets.select("set", "id"), "set").select("id").distinct()
    texts = map_blocks(texts.where(maybe_among("id", wanted)).join(wanted, "id", "left_semi"), contents, "set long, text string")
    text = [texts.toDF(f"set_{side}", f"text_{side}") for side in "ab"]
    return (near.join(text[0], F.col("a") == F.col("set_a")).join(text[1], F.col("b") == F.col("set_b"))
            .where(F.arrow_udf(linked, "boolean")("text_a", "text_b")).select("a", "b"))
