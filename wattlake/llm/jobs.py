"""The corpus jobs: each reads its tables from a folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.fill_in_middle import original_text, rearrange_texts
from wattlake.llm.filter_audit import audit_filters
from wattlake.llm.labelled import share_of_ids
from wattlake.llm.near_duplicates import near_duplicate_groups
from wattlake.llm.passage_quality import fit_quality, score_quality
from wattlake.llm.positional_index import find_passages
from wattlake.llm.quality_rules import judge_quality, text_statistics
from wattlake.llm.repeated_substrings import remove_repeated_substrings
from wattlake.llm.repeated_windows import remove_repeated_windows
from wattlake.llm.source_mixing import mix_sources, sized_documents
from wattlake.llm.subword_pieces import encode_texts
from wattlake.llm.text_scores import score_texts
from wattlake.llm.toxicity import fit_toxicity, score_toxicity
from wattlake.llm.url_filter import judge_urls
from wattlake.sources.feeds import read_table


def repeated_window_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier passages, and a digest of the rest."""
    cleaned = remove_repeated_windows(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: distinct 5-word n-grams and the group that links of 80 % similarity make."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents")).drop("group")


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of the benchmark, and the items they come from."""
    found = find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words and how many the mix takes, beside the size and target of its source."""
    mixed = mix_sources(sized_documents(read_table(spark, source_dir, "documents"), keep=["doc_id"]))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: plain text statistics, whether hard limits reject it, and the verdict of the voting rules."""
    judged = judge_quality(text_statistics(read_table(spark, source_dir, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", "votes")


#: Share of documents (one of so many parts) whose labels are kept back from training, and where scores count.
TOXIC_PARTS, TOXIC_HELD_OUT, TOXIC_FROM = 4, 2, 0.3
QUALITY_PARTS, QUALITY_HELD_OUT, QUALITY_FROM = 3, 1, 0.5


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its toxicity from 0 to 1, learned from the labels of three quarters of the ids."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = share_of_ids("doc_id", TOXIC_PARTS) == TOXIC_HELD_OUT
    scored = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its quality from 0 to 1, learned from the labels of two thirds of the ids."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = share_of_ids("doc_id", QUALITY_PARTS) == QUALITY_HELD_OUT
    scored = score_quality(docs, fit_quality(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted"))


ALLOWED_SITES = ("com/", "www.example.com/en/")
BLOCKED_SITES = ("example.com/en/", "net/es/", "net/fr/")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the site rule that fits, and whether to keep the page."""
    return judge_urls(read_table(spark, source_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


#: One of so many parts of the documents is scored without having been learned from.
SCORED_PARTS = 10


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: log10 probability of its text under a byte-level context tree and under word frequencies."""
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", share_of_ids("doc_id", SCORED_PARTS) == 0)
    scored = score_texts(docs, docs.where("not held_out"), keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_substring_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed because an earlier document holds them, and a digest of the rest."""
    cut = remove_repeated_substrings(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def subword_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number and digest of its subword ids, and a digest of the text that they decode to."""
    encoded = encode_texts(read_table(spark, source_dir, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how it was cut and rearranged, and digests of the example and of the text restored from it."""
    made = rearrange_texts(read_table(spark, source_dir, "documents"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, order of the text filters and step: documents kept and removed, and what each filter adds."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
