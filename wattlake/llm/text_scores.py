"""Score documents with a context-tree language model beside a plain word-frequency model.

Both learn from the training documents only.  The word model needs the count of every word of every text, the
tree the chance of every byte after those before it.  The most frequent of both, a fixed number, travel with the
tasks; only the others are joined with their counts and chances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import SPACED, Texts, signed, text_blocks
from wattlake.llm.context_tree import GramChances, byte_grams, count_grams
from wattlake.llm.corpus import map_blocks, numbered_texts
from wattlake.settings import checkpoint_dir

#: Words whose counts every task holds.
FREQUENT_WORDS = 1 << 16
#: Most byte grams whose chances every task holds.
FREQUENT_GRAMS = 1 << 22
#: Count added to every word.
SMOOTHING = 0.1
#: Stands for the end of a text.
_END = np.uint64(0x5EED)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, token, how often) of the distinct lower-cased words of each text and its end."""
    words = texts.words(SPACED, lower=True)
    owner = np.concatenate([words.doc, np.arange(len(texts))])
    token = np.concatenate([words.hash, np.full(len(texts), _END)])
    order = np.lexsort((token, owner))
    owner, token = owner[order], token[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])])[:len(owner)])
    return owner[first], token[first], np.diff(np.append(first, len(owner)))


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, count) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, block_bytes=8 << 20):
            words = block.words(SPACED, lower=True)
            token, n = np.unique(np.concatenate([words.hash, np.full(len(block), _END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(token)), pa.array(n)], ["token", "count"])

    return map_blocks(texts.select("text"), count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _least_frequent(sizes: DataFrame, most: int) -> int:
    """The smallest `size` from which on there are at most so many rows."""
    held, least = 0, 1 << 62
    for row in sizes.groupBy("size").count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return least


def score_texts(docs: DataFrame, training: DataFrame, keep: Sequence[str] = ("doc_id",),
                frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """The columns `keep` of every document, then n_tokens, n_known, train_tokens, base_score and score.

    The models learn from the documents in `training`, which may be some of `docs`.  Tokens are lower-cased words and
    one end, so an empty or null text has one token.  Both scores are log10 probabilities: base_score of the
    tokens by their smoothed frequency, score of the text's bytes under the context tree.
    """
    checkpoint_dir(docs.sparkSession)
    training = numbered_texts(training)
    counts = count_tokens(training).checkpoint()
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    scale = float(np.log10(size.n + SMOOTHING * (size.distinct + 1)))
    frequent = counts.orderBy(F.desc("count"), "token").limit(FREQUENT_WORDS).toArrow()
    known = frequent.column("token").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, known_count = known[order], frequent.column("count").to_numpy()[order]

    texts = numbered_texts(docs, keep).withColumn("own", F.xxhash64("id", "text"))
    chances = GramChances(training, count_grams(texts))
    grams = chances.grams.withColumn("size", F.floor(8 * F.log2("n")))
    least = _least_frequent(grams, frequent_grams)
    held = chances.of(grams.where(F.col("size") >= least)).toArrow()
    gram = held.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(gram)
    gram, gram_chance = gram[order], held.column("chance").to_numpy()[order].astype(np.float32)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the frequent words and grams add to each document, and a row for each of its others."""
        for rows, block in text_blocks(batches):
            docs, own = len(block), rows.column("own").to_numpy()
            owner, token, n = _tokens(block)
            at, is_known = _places(known, token)
            logs = np.log10(known_count[at[is_known]] + SMOOTHING)
            sums = [np.bincount(owner, n, docs).astype(np.int64), np.bincount(owner[is_known], n[is_known], docs).astype(np.int64),
                    np.bincount(owner[is_known], n[is_known] * logs, docs).astype(float)]
            found = byte_grams(block)
            # in order, neighbouring searches touch the same part of the table
            order = np.argsort(found)
            found, gram_owner = found[order], np.repeat(np.arange(docs), block.sizes + 1)[order]
            at, is_held = _places(gram, found)
            sums.append(np.bincount(gram_owner[is_held], gram_chance[at[is_held]], docs).astype(float))
            rare, rare_grams = np.flatnonzero(~is_known), np.flatnonzero(~is_held)
            others = len(rare) + len(rare_grams)
            part = pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_tokens", "found", "base", "score"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own, signed(token[rare]), signed(found[rare_grams])])),
                 pa.array(np.concatenate([own, own[owner[rare]], own[gram_owner[rare_grams]]])),
                 pa.array(np.concatenate([np.ones(docs, np.int64), n[rare], np.ones(len(rare_grams), np.int64)])),
                 pa.concat_arrays([part, pa.nulls(others, part.type)])], ["token", "own", "n", "part"])

    rare_chances = chances.of(grams.where(F.col("size") < least))
    values = (counts.select("token", "count", F.lit(None).cast("double").alias("chance"))
              .union(rare_chances.select("gram", F.lit(None).cast("long"), "chance")))
    looked_up = map_blocks(texts.select("own", "text"), look_up,
                           "token long, own long, n long, part struct<n_tokens:bigint,found:bigint,base:double,score:double>")
    word = F.col("part").isNull() & F.col("chance").isNull()
    # equal rows of a document are summed together and share the sums
    copies = F.count("part")
    summed = looked_up.join(values, "token", "left").groupBy("own").agg(
        (F.sum("part.n_tokens") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.coalesce("part.found", F.when(word & F.col("count").isNotNull(), F.col("n")), F.lit(0))) / copies)
        .cast("long").alias("n_known"),
        (F.sum(F.coalesce("part.base", F.when(word, F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)), F.lit(0.0)))
         / copies).alias("base"),
        (F.sum(F.coalesce("part.score", F.col("chance"), F.lit(0.0))) / copies).alias("score"))
    return texts.select("own", "row").join(summed, "own").select(
        "row.*", "n_tokens", "n_known", F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score")


def _places(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the ordered table, whether it is there) of each value."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
