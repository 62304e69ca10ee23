"""Remove every byte that lies in a long substring which an earlier document holds too.

Equal substrings have to meet before they can be compared.  Every window of `LENGTH` bytes is represented by
the smallest hash among its grams, which neighbouring windows mostly share, so a text falls into pieces: runs
of windows with one representative.  Equal windows have equal representatives in all documents.

Pieces that only repeat word for word count once, under the first document that holds them.  Where different
pieces share a representative, `interval_expansion` orders their suffixes and finds the windows they have in
common.  If such pieces are too many for one task, as around a phrase that very many documents hold, their
windows meet one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.arrays import Texts, among, byte_hashes, covered, distinct_pairs, of_document, signed, text_blocks, texts_of
from wattlake.llm.corpus import listed, map_blocks, maybe_among, met_elsewhere, numbered_texts
from wattlake.llm.interval_expansion import common_prefix_groups
from wattlake.settings import checkpoint_dir

LENGTH, GRAM = 50, 20
#: Bytes of pieces whose suffixes are ordered together; the windows of a larger group are spread over all tasks.
GROUP_BYTES = 2 << 20

_RESULT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def remove_repeated_substrings(docs: DataFrame, keep: Sequence[str] = ("doc_id",), group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The columns `keep` of every document, then n_bytes, n_removed, n_spans and kept (the remaining bytes).

    A null text is empty.  Rows with the same id never remove each other's bytes; a null id counts as the
    largest.  Cuts may fall inside a character, so `kept` is binary.
    """
    texts = numbered_texts(docs, keep)
    pieces = map_blocks(texts.select("id", "text"), _pieces, "key long, piece long, id long, size int")
    checkpoint_dir(docs.sparkSession)
    of_key, of_piece = Window.partitionBy("key"), Window.partitionBy("key", "piece")
    # the pieces are by far the most rows, so they are shuffled and sorted once, and what has been found is stored
    judged = (pieces.repartition("key").withColumn("first", F.min("id").over(of_piece))
              .withColumn("shared", F.min("id").over(of_key) != F.max("id").over(of_key))
              .withColumn("varied", F.min("piece").over(of_key) != F.max("piece").over(of_key))
              .withColumn("large", F.sum(F.when(F.col("id") == F.col("first"), F.col("size"))).over(of_key) > group_bytes)
              .where("shared and (id > first or varied)")
              .groupBy("id").agg(F.collect_list(F.when(F.col("id") > F.col("first"), F.col("piece"))).alias("repeated"),
                                 F.collect_list(F.expr("if(id = first and not large, piece, null)")).alias("open"),
                                 F.collect_list(F.expr("if(id = first and large, piece, null)")).alias("spread")).checkpoint())

    def holding(pieces: str) -> DataFrame:
        held = judged.where(F.size(pieces) > 0).select("id", F.col(pieces).alias("keys"))
        return texts.select("id", "text").where(maybe_among("id", held.select("id"))).join(held, "id")

    varied = map_blocks(holding("open"), _texts_of_pieces, "key long, id long, piece binary")
    windows = map_blocks(varied.repartition("key").sortWithinPartitions("key"), _repeated_windows, "key long, id long")
    spread = met_elsewhere(map_blocks(holding("spread"), _windows_of_pieces, "key long, id long"), lambda other, own: other < own)
    keys = (judged.select("id", F.explode("repeated").alias("key")).union(windows.select("id", "key")).union(spread.select("id", "key"))
            .groupBy("id").agg(F.collect_list("key").alias("keys")).checkpoint())
    # texts that hold no repeats are not shuffled
    maybe, none = maybe_among("id", keys.select("id")), F.lit(None).cast("array<long>")
    found = (texts.where(maybe).join(keys, "id", "left").select("row", "text", "keys")
             .union(texts.where(~maybe).select("row", "text", none)))
    cut = F.arrow_udf(_without_repeats, _RESULT)
    return found.select("row", cut("text", "keys").alias("cut")).select("row.*", "cut.*")


def _representatives(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(start, smallest gram hash) of every whole window."""
    lowest, width = byte_hashes(texts, GRAM), 1
    grams = LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    start = _window_starts(texts)
    return start, lowest[start]


def _window_starts(texts: Texts) -> np.ndarray:
    """Start of every whole window."""
    # no window begins among the last LENGTH - 1 bytes of a text
    late = np.minimum(texts.sizes, LENGTH - 1)
    return np.flatnonzero(~covered(texts.offsets[1:] - late, late, len(texts.data)))


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, start, end, hash) of every piece of the texts."""
    start, key = _representatives(texts)
    new = np.ones(len(start), bool)
    new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    begin, end = start[first], start[last] + LENGTH
    return (np.searchsorted(texts.offsets, begin, "right") - 1, key[first], begin, end,
            byte_hashes(texts, begin, end))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pieces of each document."""
    for rows, texts in text_blocks(batches):
        doc, key, begin, end, piece = _runs(texts)
        first = distinct_pairs(doc, piece)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(key[first])), pa.array(signed(piece[first])), pa.array(rows.column("id").to_numpy()[doc[first]]),
             pa.array((end - begin)[first].astype(np.int32))], ["key", "piece", "id", "size"])


def _texts_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces, once for each document."""
    for rows, texts in text_blocks(batches):
        doc, key, begin, end, piece = _runs(texts)
        wanted = np.flatnonzero(among(of_document(doc, piece), of_document(*listed(rows.column("keys")))))
        wanted = wanted[distinct_pairs(doc[wanted], piece[wanted])]
        data = texts.data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(key[wanted])), pa.array(rows.column("id").to_numpy()[doc[wanted]]),
             pa.array([data[a:b] for a, b in zip(begin[wanted].tolist(), end[wanted].tolist(), strict=True)], pa.binary())],
            ["key", "id", "piece"])


def _windows_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of the wanted pieces of each document."""
    for rows, texts in text_blocks(batches):
        doc, _, begin, end, piece = _runs(texts)
        wanted = among(of_document(doc, piece), of_document(*listed(rows.column("keys"))))
        start = np.flatnonzero(covered(begin[wanted], end[wanted] - begin[wanted] - LENGTH + 1, len(texts.data)))
        owner, found = np.searchsorted(texts.offsets, start, "right") - 1, byte_hashes(texts, start, start + LENGTH)
        first = distinct_pairs(owner, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(found[first])), pa.array(rows.column("id").to_numpy()[owner[first]])], ["key", "id"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(window hash, id) of the windows that a smaller id under the same key holds too."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rest.append(batch)
        if sum(b.column("piece").nbytes for b in rest) < GROUP_BYTES:
            continue
        rows = pa.concat_batches(rest)
        key = rows.column("key").to_numpy()
        whole = int(np.searchsorted(key, key[-1]))
        if whole:
            yield _expanded(rows.slice(0, whole))
        rest = [rows.slice(whole)]
    if rest:
        yield _expanded(pa.concat_batches(rest))


def _expanded(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = texts_of(rows.column("piece"))
    docs, n = len(texts), len(texts.data)
    # a separator ends every piece
    symbols = np.zeros(n + docs, np.int64)
    inside = np.ones(n + docs, bool)
    inside[texts.offsets[1:] + np.arange(docs)] = False
    symbols[inside] = texts.data.astype(np.int64) + 1
    suffixes, group = common_prefix_groups(symbols, LENGTH)

    owner = np.repeat(np.arange(docs), texts.sizes + 1)[suffixes]
    start = suffixes - owner
    whole = (start + LENGTH <= texts.offsets[owner + 1])
    start, group, owner = start[whole], group[whole], owner[whole]
    ids = rows.column("id").to_numpy()
    lowest = np.full(int(group[-1]) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, ids[owner])
    later = ids[owner] > lowest[group]
    found = byte_hashes(texts, start[later], start[later] + LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(ids[owner[later]])], ["key", "id"])


def _without_repeats(text: pa.Array, keys: pa.Array) -> pa.Array:
    done = []
    for part, texts in text_blocks(iter([pa.RecordBatch.from_arrays([text, keys], ["text", "keys"])])):
        repeated = of_document(*listed(part.column("keys")))
        gone = np.zeros(len(texts.data), bool)
        if len(repeated):
            doc, _, begin, end, piece = _runs(texts)
            whole = among(of_document(doc, piece), repeated)
            gone = covered(begin[whole], end[whole] - begin[whole], len(texts.data))
            start = _window_starts(texts)
            owner = np.searchsorted(texts.offsets, start, "right") - 1
            single = start[among(of_document(owner, byte_hashes(texts, start, start + LENGTH)), repeated)]
            gone |= covered(single, LENGTH, len(texts.data))
        owner = np.repeat(np.arange(len(texts)), texts.sizes)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1] | (owner[1:] != owner[:-1])
        kept = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets].astype(np.int32)
        done.append(pa.StructArray.from_arrays(
            [pa.array(texts.sizes), pa.array(np.bincount(owner[gone], minlength=len(texts))),
             pa.array(np.bincount(owner[begins], minlength=len(texts))),
             pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(kept), pa.py_buffer(texts.data[~gone])])],
            ["n_bytes", "n_removed", "n_spans", "kept"]))
    return pa.concat_arrays(done)
