"""Remove passages that the corpus has already seen, word for word.

A window is a run of `WINDOW` consecutive words of one document.  A word is removed if some window over it
also starts earlier: in a document with a smaller id, or before it in the same document.

Comparing every window of a corpus would shuffle a row for each of its words.  Instead, short anchors are
hashed only where a word's place modulo `PERIOD` lies in a difference cover.  For any two places, some shift
below the period takes both into the cover, so two equal windows always share an anchor at the same distance
from their starts.  Only windows around an anchor that another document shares are extended to full length
and compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import (
    SPACED,
    Texts,
    Words,
    covered,
    distinct_pairs,
    joined_words,
    of_document,
    signed,
    text_blocks,
    whole_windows,
    window_hashes,
    without_words,
)
from wattlake.llm.corpus import keys_by_document, listed, map_blocks, met_elsewhere, numbered_texts

WINDOW = 20
#: Every difference modulo 13 is the difference of two of these places.
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_RESULT = "struct<n_words:bigint,n_removed:bigint,kept_text:string>"


def remove_repeated_windows(docs: DataFrame, keep: Sequence[str] = ("doc_id",), as_written: bool = False) -> DataFrame:
    """The columns `keep` of every document, then n_words, n_removed and kept_text.

    kept_text joins the words that stay by single spaces; a text without words gives an empty one.  With
    as_written, the white space of the text stays, except after removed words.  Rows
    with the same id never remove each other's words; a null id counts as the largest.
    """
    # the same columns throughout, so that Spark shuffles the texts once for both joins
    texts = numbered_texts(docs, keep)
    anchors = map_blocks(texts.select("id", "text"), _anchors, "key long, id long")
    shared = keys_by_document(met_elsewhere(anchors, lambda other, own: other != own))
    windows = map_blocks(texts.join(shared, "id"), _windows_at_shared_anchors, "key long, id long")
    repeated = keys_by_document(met_elsewhere(windows, lambda other, own: other < own))
    cleaned = F.arrow_udf(_without_windows(as_written), _RESULT)
    return (texts.join(repeated, "id", "left")
            .select("row", cleaned("text", "keys").alias("cleaned")).select("row.*", "cleaned.*"))


def _pairs(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(ids)], ["key", "id"])


def _anchor_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word index, hash) of the anchors at cover places."""
    in_cover = np.isin(np.arange(PERIOD), COVER)
    whole = whole_windows(words, ANCHOR)
    at = np.flatnonzero(whole & in_cover[words.position[:len(whole)] % PERIOD])
    return at, window_hashes(words, ANCHOR)[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document."""
    for rows, texts in text_blocks(batches):
        words = texts.words(SPACED)
        at, keys = _anchor_places(words)
        first = distinct_pairs(words.doc[at], keys)
        yield _pairs(keys[first], rows.column("id").to_numpy()[words.doc[at[first]]])


def _windows_at_shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct full windows that hold a shared anchor."""
    for rows, texts in text_blocks(batches):
        words = texts.words(SPACED)
        at, keys = _anchor_places(words)
        shared = np.isin(of_document(words.doc[at], keys), of_document(*listed(rows.column("keys"))))
        near = np.zeros(len(words) + PERIOD + 1, np.int64)
        near[at[shared] + 1] = 1
        near = np.cumsum(near)
        whole = whole_windows(words, WINDOW)
        start = np.flatnonzero(whole & (near[PERIOD:][:len(whole)] > near[:len(whole)]))
        found = window_hashes(words, WINDOW)[start]
        first = distinct_pairs(words.doc[start], found)
        yield _pairs(found[first], rows.column("id").to_numpy()[words.doc[start[first]]])


def _laterof_document(keys: np.ndarray) -> np.ndarray:
    """True for every key that stands earlier in the array too."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    later = np.isin(keys, again) if len(again) else np.zeros(len(keys), bool)
    at = np.flatnonzero(later)
    later[at[np.unique(keys[at], return_index=True)[1]]] = False
    return later


def _clean(texts: Texts, keys: tuple[np.ndarray, np.ndarray], as_written: bool) -> pa.StructArray:
    words = texts.words(SPACED)
    start = np.flatnonzero(whole_windows(words, WINDOW))
    found = of_document(words.doc[start], window_hashes(words, WINDOW)[start])
    gone = _laterof_document(found) | np.isin(found, of_document(*keys))
    kept = ~covered(start[gone], WINDOW, len(words))
    n_words = np.diff(words.first)
    n_kept = np.bincount(words.doc[kept], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(n_words - n_kept), (without_words if as_written else joined_words)(texts, words, kept)],
        ["n_words", "n_removed", "kept_text"])


def _without_windows(as_written: bool):
    def clean(text: pa.Array, keys: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([text, keys], ["text", "keys"])
        return pa.concat_arrays([_clean(texts, listed(part.column("keys")), as_written)
                                 for part, texts in text_blocks(iter([rows]))])
    return clean
