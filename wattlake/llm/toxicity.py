"""Score toxicity with logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal steps: each coordinate has its own learning rate, so rare but telling
words learn fast, and an L1 penalty keeps all weights at zero whose gradients do not add up to more than the
penalty.  What remains is small enough to travel with every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import Texts, byte_table, distinct_pairs, mix, text_blocks
from wattlake.llm.corpus import numbered_texts
from wattlake.llm.labelled import fit_in_task, labelled_sample

#: Labelled documents to learn from.
TRAINING_ROWS = 12_000
#: Features are hashed to 2 ** BITS weights.
BITS = 20
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 6.0, 0.1

_TERM_BYTES = byte_table(b for b in range(128) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of all single words, pairs of neighbours and pairs with one word between."""
    words = texts.words(_TERM_BYTES, lower=True)
    owners, found = [words.doc], [words.hash]
    for step in (1, 2):
        n = max(0, len(words) - step)
        same = words.doc[:n] == words.doc[step:]
        found.append(mix(words.hash[:n] * np.uint64(2 * step + 1) + words.hash[step:])[same])
        owners.append(words.doc[:n][same])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def _fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """One pass of FTRL-proximal steps after another; the last weight is the bias, which has no penalty."""
    examples = []
    for rows, texts in text_blocks(batches):
        owner, feature = text_features(texts)
        first = distinct_pairs(owner, feature)
        cut = np.searchsorted(owner[first], np.arange(1, len(texts)))
        examples += zip(np.split(feature[first].astype(np.int32), cut), rows.column("label").to_pylist(), strict=True)
    bias = 1 << BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    l1 = np.array([L1])

    def weights(at: np.ndarray) -> np.ndarray:
        strong = np.where(at == bias, 0, l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - strong, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    for _ in range(EPOCHS):
        for features, label in examples:
            at = np.append(features, bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / RATE
            z[at] += error - step * w
            n[at] += error * error
    return weights(np.arange(bias + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                 rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn the weights from labels.toxic; without labels every weight is zero and every score one half."""
    return fit_in_task(labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, rows), _fit)


def score_toxicity(docs: DataFrame, weights: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every document, then its score from 0 to 1; an empty text has the base rate's."""
    used = np.flatnonzero(weights).astype(np.int32)
    values = weights[used]

    def score(text: pa.Array) -> pa.Array:
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[used] = values
        scores = []
        for _, texts in text_blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
            owner, feature = text_features(texts)
            telling = np.flatnonzero(table[feature])
            telling = telling[distinct_pairs(owner[telling], feature[telling])]
            total = np.bincount(owner[telling], table[feature[telling]], len(texts)) + table[-1]
            scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    texts = numbered_texts(docs, keep)
    return texts.select("row", F.arrow_udf(score, "double")("text").alias("score")).select("row.*", "score")
