"""Find the passages of a benchmark in a corpus with a positional inverted index.

The index lists, for each term, the documents that hold it and the places where it stands.  A phrase is looked
up from its rarest terms: their lists are short, and once every place is moved back by the term's offset in
the phrase, the phrase can only begin where the lists meet.  The remaining terms are then checked at those few
places.

The searched phrases are a stated set.  They are taken in blocks of bounded size, and only the terms by which
a block looks up its phrases are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import byte_table, covered, mix, text_blocks, texts_of, whole_windows, window_hashes
from wattlake.llm.corpus import map_blocks, numbered_texts

WINDOW = 10
#: Rarest terms of a phrase whose lists are intersected.
LOOKUP_TERMS = 2
#: Words of searched items that are looked up at once, which bounds what each task holds of them.
BLOCK_ITEM_WORDS = 2_000_000

#: Letters, digits and everything beyond ASCII make words; upper case is folded.
_TERM_BYTES = byte_table(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


@dataclass
class Phrases:
    """The distinct windows of a block of items: terms, length, and the items that hold each."""

    terms: np.ndarray      # (phrases, WINDOW), zero beyond the length
    length: np.ndarray
    items: list[list[str]]


def phrases_of(texts: Sequence[str | None], items: Sequence[str], window: int = WINDOW) -> Phrases:
    """Every window of `window` consecutive words; an item of fewer words, but not none, is one window."""
    held: dict[tuple[int, ...], list[str]] = {}
    block = texts_of(pa.array(texts, pa.string()))
    words = block.words(_TERM_BYTES, lower=True)
    for item, a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
        terms = words.hash[a:b].tolist()
        for at in range(max(min(1, len(terms)), len(terms) - window + 1)):
            held.setdefault(tuple(terms[at:at + window]), []).append(item)
    terms = np.zeros((len(held), window), np.uint64)
    for k, phrase in enumerate(held):
        terms[k, :len(phrase)] = phrase
    return Phrases(terms, np.array([len(p) for p in held], np.int64), [sorted(set(x)) for x in held.values()])


def term_frequencies(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often the whole corpus uses each of the given sorted terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for _, block in text_blocks(batches):
            at, _ = _known(block.words(_TERM_BYTES, lower=True).hash, terms)
            total += np.bincount(at, minlength=len(terms))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = np.zeros(len(terms), np.int64)
    for row in map_blocks(texts.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row.term] = row.n
    return found


def _known(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the term, place) of every hash among the sorted terms."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    place = np.flatnonzero(terms[at] == hashes)
    return at[place], place


def build_postings(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """(term, id, places): the index of the given sorted terms over all texts.  `term` is its number there."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            words = block.words(_TERM_BYTES, lower=True)
            term, at = _known(words.hash, terms)
            order = np.lexsort((at, term, words.doc[at]))
            term, at = term[order], at[order]
            doc = words.doc[at]
            new = np.ones(len(at), bool)
            new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)).astype(np.int32)),
                                              pa.array(words.position[at].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(term[first]), pa.array(rows.column("id").to_numpy()[doc[first]]), places], ["term", "id", "places"])

    return map_blocks(texts.select("id", "text"), postings, "term long, id long, places array<int>")


def _lookups(phrases: Phrases, terms: np.ndarray, frequency: np.ndarray) -> list[tuple[int, int, int]]:
    """(phrase, term, offset) of the rarest terms of each phrase."""
    found = []
    for k, n in enumerate(phrases.length):
        numbers = np.searchsorted(terms, phrases.terms[k, :n])
        for offset in np.argsort(frequency[numbers], kind="stable")[:LOOKUP_TERMS]:
            found.append((k, int(numbers[offset]), int(offset)))
    return found


def phrase_starts(postings: DataFrame, lookups: DataFrame) -> DataFrame:
    """(id, starts): where the looked-up terms (phrase, term, offset, of) of some phrase all stand in line.

    `of` is the number of terms that the phrase is looked up by.
    """
    moved = (postings.join(lookups, "term")
             .select("id", "phrase", "of", F.explode("places").alias("place"), "offset")
             .select("id", "phrase", "of", (F.col("place") - F.col("offset")).alias("start")).where("start >= 0"))
    met = moved.groupBy("id", "phrase", "of", "start").count().where("count >= of")
    return met.groupBy("id").agg(F.collect_set("start").alias("starts"))


def proximity_matches(postings: DataFrame, first: int, second: int, distance: int) -> DataFrame:
    """(id, place, other): where two indexed terms stand at most `distance` words apart, in any order."""
    sides = [postings.where(F.col("term") == t).select("id", F.explode("places").alias(name))
             for t, name in ((first, "place"), (second, "other"))]
    # neighbouring stretches of the text, so that long lists do not meet place by place
    width = distance + 1
    near = sides[1].withColumn("stretch", F.explode(F.array(*[F.floor(F.col("other") / width) + k for k in (-1, 0, 1)])))
    return (sides[0].withColumn("stretch", F.floor(F.col("place") / width)).join(near, ["id", "stretch"])
            .where((F.abs(F.col("place") - F.col("other")) <= distance) & (F.col("place") != F.col("other")))
            .select("id", "place", "other"))


_RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,clean_text:string>"


def find_passages(docs: DataFrame, items: DataFrame, keep: Sequence[str] = ("doc_id",), window: int = WINDOW,
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The columns `keep` of every document, then n_words, n_hit, items and clean_text.

    n_hit counts the words inside any occurrence of an item's window, `items` lists the items with such
    windows in string order, and clean_text is the text without the hit words, unchanged if there are none.
    A null text has no words; a null item id reads as an empty string.
    """
    texts = numbered_texts(docs)
    blocks: list[tuple[list, list]] = [([], [])]
    n_words = 0
    # the searched items are a stated set and come block by block
    for row in items.select(F.coalesce(items[item_id].cast("string"), F.lit("")).alias("i"),
                            F.coalesce(items[item_text], F.lit("")).alias("t")).toLocalIterator():
        if n_words > BLOCK_ITEM_WORDS:
            blocks.append(([], []))
            n_words = 0
        blocks[-1][0].append(row.t)
        blocks[-1][1].append(row.i)
        n_words += len(row.t.split())
    result = numbered_texts(docs, keep).select("id", "text", "row", F.expr("cast(array() as array<int>)").alias("hits"),
                                               F.expr("cast(array() as array<string>)").alias("items"))
    for block_texts, block_items in blocks:
        phrases = phrases_of(block_texts, block_items, window)
        found = _block_starts(texts, phrases)
        check = F.arrow_udf(_checked(phrases), "struct<hits:array<int>,items:array<string>>")
        if found is not None:
            result = result.join(found, "id", "left").withColumn("checked", check("text", "starts")).select(
                "id", "text", "row", F.concat("hits", "checked.hits").alias("hits"),
                F.concat("items", "checked.items").alias("items"))
    finished = F.arrow_udf(_finished, _RESULT)
    return result.select("row", finished("text", "hits", F.array_sort(F.array_distinct("items"))).alias("found")).select("row.*", "found.*")


def _block_starts(texts: DataFrame, phrases: Phrases) -> DataFrame | None:
    terms = np.unique(np.concatenate([phrases.terms[k, :n] for k, n in enumerate(phrases.length)] or [np.zeros(0, np.uint64)]))
    if not len(terms):
        return None
    lookups = _lookups(phrases, terms, term_frequencies(texts, terms))
    rare = np.unique([term for _, term, _ in lookups])
    number = {int(t): k for k, t in enumerate(rare)}
    of = np.bincount([phrase for phrase, _, _ in lookups])
    table = texts.sparkSession.createDataFrame(
        [(p, number[t], o, int(of[p])) for p, t, o in lookups], "phrase int, term long, offset int, of int")
    return phrase_starts(build_postings(texts, terms[rare]), table)


def _phrase_hash(terms: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each row's first `length` terms, equal to that of `window_hashes`."""
    base = [np.uint64(mix(np.array([n + 1], np.uint64))[0] | np.uint64(1)) for n in range(terms.shape[1] + 1)]
    found = np.zeros(len(terms), np.uint64)
    for n in np.unique(length):
        rows, total = length == n, np.zeros(int((length == n).sum()), np.uint64)
        for k in range(n):
            total = total * base[n] + terms[rows, k]
        found[rows] = mix(total)
    return found


def _checked(phrases: Phrases):
    """Check all terms of the phrases at the places that the index gives."""
    lengths = np.unique(phrases.length)
    keys = _phrase_hash(phrases.terms, phrases.length)
    order = np.argsort(keys)
    keys, items, length = keys[order], [phrases.items[k] for k in order], phrases.length[order]

    def check(text: pa.Array, starts: pa.Array) -> pa.Array:
        hits, names = [], []
        rows = pa.RecordBatch.from_arrays([text, starts.fill_null([])], ["text", "starts"])
        for part, block in text_blocks(iter([rows])):
            places = part.column("starts")
            sizes = np.diff(places.offsets.to_numpy())
            if not sizes.any():
                hits += [[]] * len(part)
                names += [[]] * len(part)
                continue
            words = block.words(_TERM_BYTES, lower=True)
            doc = np.repeat(np.arange(len(part)), sizes)
            at = words.first[doc] + places.flatten().to_numpy()
            found_hits = [set() for _ in range(len(part))]
            found_names = [set() for _ in range(len(part))]
            for n in lengths:
                hashes, whole = window_hashes(words, int(n), seed=int(n)), whole_windows(words, int(n))
                inside = at < len(hashes)
                d, a = doc[inside], at[inside]
                fits = whole[a] & (words.doc[a] == d)
                number, place = _known(hashes[a[fits]], keys)
                for k, p in zip(number, place, strict=True):
                    if length[k] == n:
                        owner, start = d[fits][p], a[fits][p] - words.first[d[fits][p]]
                        found_hits[owner].update(range(start, start + n))
                        found_names[owner].update(items[k])
            hits += [sorted(x) for x in found_hits]
            names += [sorted(x) for x in found_names]
        return pa.StructArray.from_arrays([pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))],
                                          ["hits", "items"])
    return check


def _finished(text: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
    """Count words and hits and cut the hit words out of the text."""
    done = []
    rows = pa.RecordBatch.from_arrays([text, hits, items], ["text", "hits", "items"])
    for part, block in text_blocks(iter([rows])):
        words = block.words(_TERM_BYTES, lower=True)
        places = part.column("hits")
        doc = np.repeat(np.arange(len(part)), np.diff(places.offsets.to_numpy()))
        hit = np.unique(words.first[doc] + places.flatten().to_numpy().astype(np.int64))
        clean = part.column("text").to_pylist() if len(hit) else part.column("text")
        for d in np.unique(words.doc[hit]):
            own = hit[words.doc[hit] == d]
            gone = covered(words.start[own] - block.offsets[d], words.end[own] - words.start[own], int(block.sizes[d]))
            clean[d] = bytes(block.data[block.offsets[d]:block.offsets[d + 1]][~gone]).decode()
        done.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first)), pa.array(np.bincount(words.doc[hit], minlength=len(part))),
             part.column("items"), pa.array(clean, pa.string())], ["n_words", "n_hit", "items", "clean_text"]))
    return pa.concat_arrays(done)
