"""Judge URLs by rules and, where no rule fits, by how accepted and rejected URLs are spelled.

Two character models are counted, one over the URLs that the rules allow and one over those that they block.
Each predicts a character from up to `ORDER` characters before it: every context length mixes its own counts
with the prediction of the next shorter one.  A URL is allowed if its log-likelihood under the first model
exceeds that under the second by more than a calibrated difference for each character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import Texts, mix, text_blocks
from wattlake.llm.corpus import map_blocks

ORDER = 5
#: Contexts are hashed to 2 ** BITS counts for each model, which bounds what a task holds.
BITS = 18
#: Weight of the shorter context's prediction.
BACKOFF = 2.0
#: Differences are calibrated in so many steps between -LIMIT and LIMIT.
STEPS, LIMIT = 2000, 5.0
#: One of so many parts of the URLs that a rule fits calibrates the bound.
CALIBRATION_PARTS = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for a null or a URL without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules `host/path` that fits the host or a parent domain and begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        found = F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"), rule).otherwise(found)
    return found


def _contexts(texts: Texts) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """URL of each character, and for every context length the slots of the context and of context plus character."""
    size = texts.sizes
    owner = np.repeat(np.arange(len(texts)), size)
    place = np.arange(len(texts.data)) - texts.offsets[owner]
    value = texts.data.astype(np.uint64) + np.uint64(1)
    context, contexts, grams = np.zeros(len(value), np.uint64), [], []
    for length in range(ORDER + 1):
        if length:
            before = np.zeros(len(value), np.uint64)
            before[length:] = value[:-length]
            before[place < length] = 0
            context = mix(context * np.uint64(257) + before)
        key = mix(context + np.uint64(length))
        contexts.append((key >> np.uint64(64 - BITS)).astype(np.int64))
        grams.append((mix(key + value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64))
    return owner, contexts, grams


def count_characters(urls: DataFrame) -> np.ndarray:
    """Counts of contexts and of context plus character for (url, allowed), shape (2, 2, 2 ** BITS)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2, 1 << BITS), np.int64)
        for rows, texts in text_blocks(batches, "url"):
            owner, contexts, grams = _contexts(texts)
            allowed = rows.column("allowed").to_numpy(zero_copy_only=False).astype(bool)[owner]
            for kind, slots in enumerate((contexts, grams)):
                for model in (0, 1):
                    total[model, kind] += np.bincount(np.concatenate([s[allowed == model] for s in slots]), minlength=1 << BITS)
        flat = total.ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["slot", "n"])

    counts = np.zeros(4 << BITS)
    summed = map_blocks(urls, count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = summed.toArrow()
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(2, 2, -1).astype(np.float32)


def likelihood_difference(urls: DataFrame, counts: np.ndarray) -> DataFrame:
    """Add `difference`: log-likelihood as an allowed URL less that as a blocked one, per character."""
    def compare(url: pa.Array) -> pa.Array:
        found = []
        for _, texts in text_blocks(iter([pa.RecordBatch.from_arrays([url], ["url"])]), "url"):
            owner, contexts, grams = _contexts(texts)
            logs = []
            for context_counts, gram_counts in counts:
                chance = np.full(len(owner), 1 / 256)
                for context, gram in zip(contexts, grams, strict=True):
                    n = context_counts[context]
                    chance = (np.minimum(gram_counts[gram], n) + BACKOFF * chance) / (n + BACKOFF)
                logs.append(np.bincount(owner, np.log(chance), len(texts)))
            found.append((logs[1] - logs[0]) / np.maximum(1, texts.sizes))
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return urls.withColumn("difference", F.arrow_udf(compare, "double")("url"))


def calibrated_bound(scored: DataFrame) -> float:
    """The difference that best separates (difference, allowed), both kinds weighing the same."""
    step = F.floor((F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "difference")) + LIMIT) / (2 * LIMIT) * STEPS)
    seen = np.zeros((2, STEPS + 1))
    for row in scored.groupBy(step.alias("step"), "allowed").count().collect():
        seen[int(row.allowed), int(row.step)] = row["count"]
    share = seen / np.maximum(1, seen.sum(axis=1, keepdims=True))
    # allowed URLs below the bound and blocked ones from it on are errors
    errors = np.concatenate([[0], np.cumsum(share[1])]) + 1 - np.concatenate([[0], np.cumsum(share[0])])
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(best[len(best) // 2] / STEPS * 2 * LIMIT - LIMIT)


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The columns `keep` of every page, then host, path, rule, verdict and difference.

    A null URL or one without `://` has an empty host and path, which no rule fits.  The models learn from and judge
    whole URLs, null as an empty one.  The bound is calibrated on a fifth of the URLs, by models of the others.
    """
    host, path = url_parts(pages["url"])
    parted = pages.select(F.struct(*[pages[f"`{c}`"] for c in keep]).alias("row"), host.alias("host"), path.alias("path"),
                          F.coalesce(pages["url"], F.lit("")).alias("url"))
    ruled = parted.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    judged = ruled.where("rule is not null").select("url", F.col("rule").isin(list(allow)).alias("allowed"))
    apart = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_PARTS)) == 0
    counts = count_characters(judged.where(~apart))
    bound = calibrated_bound(likelihood_difference(judged.where(apart), counts))
    counts = counts + count_characters(judged.where(apart))
    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(allow))).otherwise(F.col("difference") >= bound)
    return likelihood_difference(ruled, counts).select(
        "row.*", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "difference")
