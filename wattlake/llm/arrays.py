"""Vectorised text primitives for tasks that read Arrow batches.

Every function works on a whole block of documents at once: the UTF-8 bytes of all texts lie in one
numpy array, and words, hashes and windows are computed for all of them in a few array operations.
Equal words and equal word sequences get equal hashes in every task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once; a single longer document makes a block of its own.
BLOCK_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: White space that separates words: space and the control characters tab to carriage return.
SPACE_BYTES = (0x20, *range(0x09, 0x0E))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    """A random-looking 64-bit value per byte; with `lower`, A-Z share the values of a-z."""
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_STEP))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


class _Kept(dict):
    """Tables that a task keeps between blocks; a copy sent to another process starts empty."""

    def __reduce__(self):
        return _Kept, ()


_powers = _Kept()


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """The words of a block: byte range, 64-bit hash and document of each, in text order."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    #: first[d]:first[d + 1] are the words of document d
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def position(self) -> np.ndarray:
        """Place of each word within its document, from 0."""
        return np.arange(len(self.start)) - self.first[self.doc]


@dataclass
class Texts:
    """The texts of a block of rows; a null text is an empty one."""

    data: np.ndarray
    #: offsets[d]:offsets[d + 1] are the bytes of document d
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def words(self, is_word: np.ndarray, lower: bool = False) -> Words:
        """Maximal runs of bytes for which the 256-entry table `is_word` holds."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = is_word[self.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.offsets[1:-1]
        begins[edges] = inside[edges]
        start = np.flatnonzero(begins)
        ends = np.zeros(len(self.data) + 1, bool)
        ends[1:] = inside[:-1] & ~inside[1:]
        edges = edges[edges > 0]
        ends[edges] |= inside[edges - 1]
        end = np.flatnonzero(ends)
        first = np.searchsorted(start, self.offsets)
        doc = np.repeat(np.arange(len(self)), np.diff(first))
        return Words(start, end, self._hashes(start, end, lower), doc, first)

    def _hashes(self, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
        """Hash of the bytes in each range."""
        inverse = pow(_STEP, -1, 1 << 64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[self.data] * _power_table(_STEP, len(self.data)), out=sums[1:])
        return mix((sums[end] - sums[start]) * _power_table(inverse, len(self.data) + 1)[start])


def byte_table(separators) -> np.ndarray:
    """A 256-entry table that is false for the separators."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


SPACED = byte_table(SPACE_BYTES)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into blocks of about `block_bytes` of text and expose their bytes."""
    for batch in batches:
        sizes = batch.column(column)
        if not len(sizes):
            continue
        cumulated = np.cumsum(_lengths(sizes))
        at = 0
        while at < len(batch):
            done = cumulated[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(cumulated, done + block_bytes, "right")))
            part = batch.slice(at, to - at)
            yield part, texts_of(part.column(column))
            at = to


def _lengths(column: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column."""
    sizes = _lengths(column)
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, starts, data = column.buffers()
    if data is None or not offsets[-1]:
        return Texts(np.zeros(0, np.uint8), offsets)
    begin = int(np.frombuffer(starts, width)[column.offset])
    return Texts(np.frombuffer(data, np.uint8)[begin:begin + int(offsets[-1])], offsets)


def window_hashes(words: Words, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the `length` words from each word on; only whole windows of one document are meaningful.

    See `whole_windows` for those.  Different seeds give independent hashes of the same windows.
    """
    n = max(0, len(words) - length + 1)
    base = np.uint64(mix(np.array([seed + 1], np.uint64))[0] | np.uint64(1))
    found = np.zeros(n, np.uint64)
    for k in range(length):
        found *= base
        found += words.hash[k:k + n]
    return mix(found)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """True for each word that begins a window of `length` words within its document."""
    n = max(0, len(words) - length + 1)
    return words.doc[:n] == words.doc[length - 1:length - 1 + n]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.astype(np.uint64, copy=False).view(np.int64)


def covered(starts: np.ndarray, length, n: int) -> np.ndarray:
    """True for each of n places that lies in one of the ranges [start, start + length)."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def distinct_pairs(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Index of the first of each distinct (group, value), ordered by both."""
    order = np.lexsort((value, group))
    g, v = group[order], value[order]
    new = np.ones(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (v[1:] != v[:-1])
    return order[new]


def joined_words(texts: Texts, words: Words, kept: np.ndarray, separator: int = 0x20) -> pa.Array:
    """The kept words of each document, joined by a separator byte."""
    start, end, doc = words.start[kept], words.end[kept], words.doc[kept]
    sizes = end - start + 1
    to = np.cumsum(sizes)
    out = np.append(texts.data, np.uint8(separator))[_ranges(start, sizes, len(texts.data))]
    out[to - 1] = separator
    last = np.searchsorted(doc, np.arange(len(texts)), "right")
    ends = np.concatenate([[0], to])[last]
    some = np.diff(np.concatenate([[0], last])) > 0
    keep = np.ones(len(out), bool)
    keep[ends[some] - 1] = False
    offsets = np.concatenate([[0], ends - np.cumsum(some)])
    return string_array(out[keep], offsets)


def without_words(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """The texts without the words that are not kept and the separators after those."""
    start, next_start = words.start, np.append(words.start[1:], len(texts.data))
    until = np.minimum(next_start, texts.offsets[words.doc + 1])
    change = np.zeros(len(texts.data) + 1, np.int64)
    np.add.at(change, start[~kept], 1)
    np.add.at(change, until[~kept], -1)
    stays = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(stays)])[texts.offsets]
    return string_array(texts.data[stays], offsets)


def _ranges(start: np.ndarray, sizes: np.ndarray, last: int) -> np.ndarray:
    """start, start + 1, ... for each range, none beyond `last`."""
    to = np.cumsum(sizes)
    return np.minimum(np.repeat(start - (to - sizes), sizes) + np.arange(int(to[-1]) if len(to) else 0), last)


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string column from UTF-8 bytes and the offset of each text, the end included."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))


def byte_hashes(texts: Texts, start, end: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes in each range, or with one number, of so many bytes from each byte of the block on."""
    if end is None:
        start, end = (at := np.arange(max(0, len(texts.data) - start + 1))), at + start
    return texts._hashes(start, end, False)


def of_document(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One value for a document of the block and a key."""
    return mix(keys + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """True for each hash that `wanted` holds too.

    A table of the lowest bits settles most values that are not wanted, so only the others are searched for.
    """
    table = np.zeros(1 << max(10, int(16 * len(wanted)).bit_length()), bool)
    mask = np.uint64(len(table) - 1)
    table[wanted & mask] = True
    found = table[values & mask]
    at = np.flatnonzero(found)
    found[at] = np.isin(values[at], wanted)
    return found
