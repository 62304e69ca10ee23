"""Prepare a document corpus for training, stage by stage.

STAGES lists (name, function).  Each function takes the session, the documents that its predecessor left and
the folder of the other tables, and returns documents with the same columns; the last one adds what the mix
takes of each.  `run` stores the result of every stage in the shared checkpoint folder and reads it back, so a
lost executor costs at most the running stage.

Rows may hold nulls.  A null text counts as empty and leaves a stage that edits texts as an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.corpus import LAST_ID, maybe_among
from wattlake.llm.jobs import TOXIC_FROM
from wattlake.llm.near_duplicates import near_duplicate_groups
from wattlake.llm.positional_index import find_passages
from wattlake.llm.repeated_windows import remove_repeated_windows
from wattlake.llm.source_mixing import mix_sources, sized_documents
from wattlake.llm.toxicity import fit_toxicity, score_toxicity
from wattlake.settings import new_run_folder
from wattlake.sources.feeds import read_table


def _packed(docs: DataFrame, *apart: str) -> DataFrame:
    """Keep the columns in one struct, so that none of them can clash with a result; `apart` stay outside."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in apart]
    return docs.select("doc_id", "text", F.struct(*kept).alias("document"))


def _with_text(edited: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of `docs` with edited texts and their lengths."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return edited.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the bound; all of them if no document has a label to learn from."""
    weights = fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    if not weights.any():
        return docs
    return score_toxicity(_packed(docs), weights, ["document"]).where(F.col("score") < TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; texts without words all stay.

    Rows are told apart by id and text, so copies that share an id, or have none, are duplicates like others.
    """
    id_, text = F.coalesce("doc_id", F.lit(LAST_ID)), F.xxhash64(F.coalesce("text", F.lit("")))
    marked = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "text",
                          F.struct(id_.alias("id"), text.alias("text")).alias("own")).withColumn("key", F.xxhash64("own")))
    equal = (near_duplicate_groups(marked, ["own"]).where(F.col("group").isNotNull())
             .groupBy("group", "own").agg(F.count("*").alias("rows")).checkpoint())
    first = equal.groupBy("group").agg(F.min("own").alias("own")).withColumn("first", F.lit(True))
    doubtful = (equal.join(first, ["group", "own"], "left").where("first is null or rows > 1")
                .select("own", F.coalesce("first", F.lit(False)).alias("first")).checkpoint())
    # most documents have no copies and stay without being shuffled
    maybe = maybe_among("key", doubtful.select(F.xxhash64("own")))
    settled = marked.where(maybe).select("document", "own").join(doubtful, "own", "left")
    # rows with the same id and text: any one will do, the smallest makes reruns agree
    single = settled.where("first").groupBy("own").agg(F.min("document").alias("document"))
    return (marked.where(~maybe).select("document.*").union(settled.where("first is null").select("document.*"))
            .union(single.select("document.*")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds word for word."""
    return _with_text(remove_repeated_windows(_packed(docs, "text"), ["document"], as_written=True), docs, "kept_text")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages of the benchmark."""
    found = find_passages(_packed(docs, "text"), read_table(spark, source_dir, "benchmark"), ["document"])
    return _with_text(found, docs, "clean_text")


def free_name(name: str, taken: Sequence[str]) -> str:
    """The name, with an underscore for every column that already has it."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words taken and the slots of the schedule that take them.

    The two columns are named taken_words and taken_slots, with an underscore more if the documents have such a column.
    """
    sized = sized_documents(docs, keep=docs.columns)
    return mix_sources(sized).where("taken > 0").select(
        *[F.col(f"row.`{c}`") for c in docs.columns], *[F.col(c).alias(free_name(f"taken_{name}", docs.columns)) for c, name in (("taken", "words"), ("slots", "slots"))])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
