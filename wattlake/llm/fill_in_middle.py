"""Turn texts into fill-in-the-middle examples, and examples back into texts.

A document is a piece table: a list of pieces, each a range of an immutable buffer.  At first one piece covers the
whole text.  Cutting splits it into prefix, middle and suffix, an arrangement puts these in another order, each
behind its sentinel, and digests and outputs read the pieces one after another; no text is copied before that.
Restoring cuts an output at its sentinels and applies the inverse permutation.

Which documents are rearranged, where they are cut and how depends on a seed and the id alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattlake.llm.arrays import SPACED, Texts, text_blocks
from wattlake.llm.corpus import map_blocks, numbered_texts

#: Sentinels before prefix, middle and suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
#: Order in which an output holds the parts 0 prefix, 1 middle and 2 suffix.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"


class Piece(NamedTuple):
    """A range of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The pieces between these places of the buffer, in order."""
        edges = (self.start, *places, self.end)
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]

    def data(self) -> memoryview:
        return self.buffer[self.start:self.end]


def arranged(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its sentinel."""
    return [piece for part in ARRANGEMENTS[form]
            for piece in (Piece(memoryview(SENTINELS[part]), 0, len(SENTINELS[part])), parts[part])]


def restored(output: Piece, form: str) -> list[Piece]:
    """The pieces of an output that make up the text it came from."""
    if form == PLAIN:
        return [output]
    data, at, parts = bytes(output.data()), 0, {}
    order = ARRANGEMENTS[form]
    for part, following in zip(order, (*order[1:], None), strict=True):
        at += len(SENTINELS[part])
        end = len(data) if following is None else data.index(SENTINELS[following], at)
        parts[part] = Piece(output.buffer, output.start + at, output.start + end)
        at = end
    return [parts[part] for part in sorted(parts)]


def digest(pieces: Sequence[Piece]) -> str:
    """SHA-256 of the pieces, read one after another."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.data())
    return found.hexdigest()


def _unit_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all units of a block and the number of units before each text.

    A unit is a word with the white space before it; white space at the end of a text is a unit of its own.
    """
    word = np.append(SPACED[texts.data], False)
    last = word[:-1] & ~word[1:]
    edges = texts.offsets[1:][texts.sizes > 0] - 1
    last[edges] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, texts.offsets, "right")


def rearrange_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), seed: int = 42, percent: int = 50,
                    suffix_first_percent: int = 80) -> DataFrame:
    """(row, n, form, prefix_chars, middle_chars, output, output_sha256) of every document.

    `percent` of the documents are rearranged, of these `suffix_first_percent` with the suffix in front (spm), the others
    with the prefix (psm).  Texts that are empty or hold a sentinel stay as they are (plain) and have no character
    counts.  n counts the units between which a text may be cut.  A null text is empty; rows with the same id are cut
    after the same draws, and a null id counts as the largest.
    """
    texts = numbered_texts(docs, keep)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = [F.conv(F.substring(hashed, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            data = texts.data.tobytes()
            buffer, (ends, first) = memoryview(data), _unit_ends(texts)
            chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            draws = rows.column("drawn").flatten().to_numpy().reshape(-1, 4).tolist()
            made = []
            for doc, (one, other, rearranged, suffix_first) in enumerate(draws):
                start, end = texts.offsets[doc:doc + 2].tolist()
                n = int(first[doc + 1] - first[doc])
                if start == end or rearranged % 100 >= percent or any(data.find(s, start, end) >= 0 for s in SENTINELS):
                    made.append((n, PLAIN, None, None, [Piece(buffer, start, end)]))
                    continue
                places = [int(ends[first[doc] + units - 1]) if units else start for units in sorted((one % (n + 1), other % (n + 1)))]
                form = "spm" if suffix_first % 100 < suffix_first_percent else "psm"
                prefix, middle = np.diff(chars[[start, *places]]).tolist()
                made.append((n, form, prefix, middle, arranged(Piece(buffer, start, end).cut(*places), form)))
            n, form, prefix, middle, pieces = zip(*made, strict=True)
            output = pa.array([b"".join(piece.data() for piece in table) for table in pieces], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 output.cast(pa.string()), pa.array(map(digest, pieces), pa.string())],
                ["row", *(field.name for field in _MADE)])

    return map_blocks(texts.withColumn("drawn", F.array(*drawn)), rearrange, StructType([texts.schema["row"], *_MADE]))


_MADE = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
         StructField("middle_chars", LongType()), StructField("output", StringType()), StructField("output_sha256", StringType())]


def original_text(output: str, form: str) -> Column:
    """The text from which an output of this form was made, from the columns that hold both; null if either is null."""
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if data is None or form is None else b"".join(
            piece.data() for piece in restored(Piece(memoryview(data), 0, len(data)), form)).decode()
            for data, form in zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(restore, "string")(output, form)
