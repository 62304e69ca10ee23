"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Slot i of the schedule takes the point frac(i * golden ratio), which falls into one source's share of the
cumulated weights.  Such points spread so evenly that every stretch of the schedule, not only its whole,
keeps each source close to its weight, and any slot can be computed on its own.

The documents of each source are shuffled and cut into blocks of equally many words; a source's k-th slot
takes its k-th block and starts over after the last one.  Small sources have smaller blocks, and so more slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattlake.llm.corpus import numbered_texts

#: Words in a block, at most, and slots that a source gets, at least, as far as blocks of one word allow it.  A source's
#: slots come within a few of its share, so one with few slots could miss its target.
BLOCK_WORDS, LEAST_SLOTS = 64, 128
#: Times that a source may be used in whole.
MOST_REPEATS = 3
#: Slots whose ranks one task counts, and documents that lie in one stretch of a shuffled source.
RUN_SLOTS, RUN_DOCS = 1 << 16, 1 << 12

_GOLDEN = 0.6180339887498949


def target_words(sizes: dict, weights: dict, most_repeats: float = MOST_REPEATS) -> dict:
    """Words to take from each source: the total by weight, but at most `most_repeats` times a source's size.

    What a full source cannot take goes to the others by weight, until nothing is left or all are full.
    """
    targets, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s]}, float(sum(sizes.values()))
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share > most_repeats * sizes[s]}
        for s in full or open_:
            targets[s] = most_repeats * sizes[s] if full else weights[s] * share
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def sized_documents(docs: DataFrame, source_column: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """(id, source, size, row): documents and their number of words; a null text has none."""
    kept = list(dict.fromkeys([source_column, *keep]))
    texts = numbered_texts(docs, kept)
    # a word begins where white space or the start of the text is followed by something else
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return texts.select("id", F.col(f"row.`{source_column}`").alias("source"), size.alias("size"), "row")


def repeating_weights(sources: Sequence[str | None], cycle: Sequence[float] = (1, 2, 3)) -> dict:
    """Weights from a repeating cycle over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(sized: DataFrame, weights: dict | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(id, source, size, row, source_size, target, taken, slots) of every document.

    `taken` is how many of its words the mix takes, repeats counted, and `slots` lists the slots that take
    them.  Sources without a weight are not possible; documents without words are taken by no slot.  The
    driver keeps one number for each source, as it has to for the weights.
    """
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = target_words(sizes, weights or repeating_weights(list(sizes)))
    spark = sized.sparkSession
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = {s: max(1, min(block_words, int(targets[s] // LEAST_SLOTS))) for s in names}
    totals = spark.createDataFrame(
        [(k, s, sizes[s], float(targets[s]), blocks[s]) for k, s in enumerate(names)],
        "source_no int, source string, source_size long, target double, block_words int")
    named = sized.join(F.broadcast(totals), sized["source"].eqNullSafe(totals["source"])).drop(totals["source"])
    placed = _in_shuffled_order(named)
    schedule = slot_schedule(spark, names, sizes, targets, blocks)

    pieces = placed.where("size > 0").select(
        "source_no", "place", "begin", "size", "block_words",
        F.explode(F.sequence(F.floor(F.col("begin") / F.col("block_words")),
                             F.floor((F.col("begin") + F.col("size") - 1) / F.col("block_words")))).alias("block"))
    inside = (F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
              - F.greatest(F.col("begin"), F.col("block") * F.col("block_words")))
    taken = (pieces.join(schedule, ["source_no", "block"])
             .groupBy("source_no", "place").agg(F.sum(inside).alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots")))
    return placed.join(taken, ["source_no", "place"], "left").select(
        "id", "source", "size", "row", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"))


def _in_shuffled_order(named: DataFrame) -> DataFrame:
    """Add each document's `place`, unique in its source, and the word at which it begins there.

    The order is that of a hash.  It is cut into stretches, so that no task has to order a whole source: the
    stretches are summed first, and each then counts on from the words before it.
    """
    shuffled = F.xxhash64("id", F.xxhash64("row"))
    counts = named.groupBy("source_no").agg(F.count("*").alias("docs"))
    stretches = counts.select("source_no", F.ceil(F.col("docs") / RUN_DOCS).alias("stretches"))
    dealt = (named.join(F.broadcast(stretches), "source_no").withColumn("hash", shuffled)
             .withColumn("stretch", F.pmod("hash", "stretches")))
    words = dealt.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    earlier = words.select("source_no", "stretch", _sum_before("words", Window.partitionBy("source_no").orderBy("stretch")).alias("offset"))
    own = Window.partitionBy("source_no", "stretch").orderBy("hash", "id", "size")
    return (dealt.join(earlier, ["source_no", "stretch"])
            .withColumn("begin", F.col("offset") + _sum_before("size", own))
            .withColumn("place", F.col("stretch") * (1 << 40) + F.row_number().over(own))
            .drop("stretches", "stretch", "hash", "offset"))


def _sum_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")


def slot_schedule(spark, names: list, sizes: dict, targets: dict, block_words: dict) -> DataFrame:
    """(slot, source_no, block): the source and the block that each slot of the mix takes.

    Ranks within a source are counted run by run: how many slots each source has in every run, then how many
    before it, then within it.  Slots beyond a source's most repeats stay empty.
    """
    wanted = {s: targets[s] / block_words[s] for s in names}
    total = sum(wanted.values())
    n_slots = round(total)
    shares, reached = [], 0.0
    for s in names:
        reached += wanted[s] / total if total else 0
        shares.append(reached)
    blocks = spark.createDataFrame([(k, -(-sizes[s] // block_words[s])) for k, s in enumerate(names)],
                                   "source_no int, blocks long")
    point = F.col("slot") * F.lit(_GOLDEN) % 1
    bounds = F.array(*[F.lit(x) for x in shares[:-1]]).cast("array<double>")
    source = F.size(F.filter(bounds, lambda bound: bound <= F.col("point")))
    slots = (spark.range(n_slots).select(F.col("id").alias("slot")).withColumn("point", point)
             .select("slot", source.cast("int").alias("source_no"), F.floor(F.col("slot") / RUN_SLOTS).alias("run")))
    per_run = slots.groupBy("source_no", "run").agg(F.count("*").alias("n"))
    before = per_run.select("source_no", "run", _sum_before("n", Window.partitionBy("source_no").orderBy("run")).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    return (slots.join(before, ["source_no", "run"]).join(F.broadcast(blocks), "source_no")
            .withColumn("rank", rank).where(F.col("rank") < MOST_REPEATS * F.col("blocks"))
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block")))
