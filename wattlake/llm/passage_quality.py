"""Score document quality by attention over passages.

Only whole documents are labelled, though often a single passage makes a document bad.  So every passage is
encoded on its own, a gated attention learns from the document labels which passages matter, and the document
is judged by the attention-weighted mean of its passages (multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.arrays import SPACED, Texts, mix, text_blocks
from wattlake.llm.corpus import numbered_texts
from wattlake.llm.labelled import fit_in_task, labelled_sample

#: Labelled documents to learn from, and words in a passage.
TRAINING_ROWS, PASSAGE_WORDS = 6_000, 64
HIDDEN, GATES = 16, 8
STEPS, BATCH_DOCUMENTS, RATE = 1500, 64, 0.01

#: Passages are described by how often each kind of byte occurs: every ASCII character that is neither letter
#: nor digit on its own, then lower case, upper case, digits and everything beyond ASCII.
_KINDS = np.zeros(256, np.int64)
_KINDS[:128] = [0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 4 + b % 60
                for b in range(128)]
_KINDS[128:] = 3
N_KINDS = 64
N_FEATURES = N_KINDS + 5


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(document, features) of every passage; a text without words has one passage of zeros."""
    words = texts.words(SPACED)
    n_words = np.diff(words.first)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.cumsum(n_passages) - n_passages
    doc = np.repeat(np.arange(len(texts)), n_passages)
    of_word = first[words.doc] + words.position // PASSAGE_WORDS
    size = np.bincount(of_word, minlength=len(doc))
    found = np.zeros((len(doc), N_FEATURES), np.float32)

    sizes = words.end - words.start
    to = np.cumsum(sizes)
    of_byte = np.repeat(of_word, sizes)
    at = np.repeat(words.start - (to - sizes), sizes) + np.arange(len(of_byte))
    kinds = np.bincount(of_byte * N_KINDS + _KINDS[texts.data[at]], minlength=len(doc) * N_KINDS).reshape(-1, N_KINDS)
    found[:, :N_KINDS] = np.sqrt(kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True)))

    share = np.maximum(1, size)
    found[:, N_KINDS] = _distinct(of_word, words.hash, len(doc)) / share
    # three words in a row that the document has used before
    n = max(0, len(words) - 2)
    triple = mix(words.hash[:n] * np.uint64(3) + words.hash[1:n + 1] * np.uint64(5) + words.hash[2:] * np.uint64(7)) if n else words.hash[:0]
    whole = words.doc[:n] == words.doc[2:]
    fresh = _distinct(words.doc[:n][whole], triple[whole], len(texts)) / np.maximum(1, n_words - 2)
    found[:, N_KINDS + 1] = np.where(n_words > 2, fresh, 1)[doc]
    found[:, N_KINDS + 2] = np.minimum(2, kinds.sum(axis=1) / share / 10)
    found[:, N_KINDS + 3] = np.log1p(size) / np.log1p(PASSAGE_WORDS)
    found[:, N_KINDS + 4] = np.minimum(1, np.log1p(n_words) / 10)[doc]
    return doc, found


def _distinct(group: np.ndarray, value: np.ndarray, groups: int) -> np.ndarray:
    """Number of distinct values in each group."""
    keys = mix(value + group.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return np.bincount(group[np.unique(keys, return_index=True)[1]], minlength=groups)


_SHAPES = ((N_FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN,), (1,))


def _parts(model: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES])
    return [x.reshape(s) for x, s in zip(np.split(model, ends[:-1]), _SHAPES, strict=True)]


def _forward(model: np.ndarray, doc: np.ndarray, x: np.ndarray, n: int):
    """Score of each of n documents and what the gradient needs; passages are ordered by document."""
    encode, shift, values, gates, attend, judge, bias = _parts(model)
    h = np.tanh(x @ encode + shift)
    v, g = np.tanh(h @ values), 1 / (1 + np.exp(-(h @ gates)))
    logit = (v * g) @ attend
    first = np.searchsorted(doc, np.arange(n))
    weight = np.exp(logit - np.maximum.reduceat(logit, first)[doc])
    weight /= np.add.reduceat(weight, first)[doc]
    pooled = np.add.reduceat(weight[:, None] * h, first)
    score = 1 / (1 + np.exp(-np.clip(pooled @ judge + bias, -35, 35)))
    return score, (h, v, g, weight, pooled)


def _gradient(model: np.ndarray, doc: np.ndarray, x: np.ndarray, label: np.ndarray) -> np.ndarray:
    _, _, values, gates, attend, judge, _ = _parts(model)
    score, (h, v, g, weight, pooled) = _forward(model, doc, x, len(label))
    error = (score - label) / len(label)
    on_pooled = error[:, None] * judge
    on_logit = weight * ((h - pooled[doc]) * on_pooled[doc]).sum(axis=1)
    on_v, on_g = on_logit[:, None] * attend * g * (1 - v * v), on_logit[:, None] * attend * v * g * (1 - g)
    on_h = (weight[:, None] * on_pooled[doc] + on_v @ values.T + on_g @ gates.T) * (1 - h * h)
    return np.concatenate([(x.T @ on_h).ravel(), on_h.sum(axis=0), (h.T @ on_v).ravel(), (h.T @ on_g).ravel(),
                           (v * g).T @ on_logit, pooled.T @ error, [error.sum()]])


def _fit(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Adam steps over random batches of documents; a fixed seed makes reruns agree."""
    bags, labels = [], []
    for rows, texts in text_blocks(batches):
        doc, x = passages(texts)
        bags += np.split(x, np.searchsorted(doc, np.arange(1, len(texts))))
        labels += rows.column("label").to_pylist()
    random = np.random.default_rng(7)
    model = np.concatenate([random.normal(0, 1 / np.sqrt(s[0]), int(np.prod(s))) if len(s) > 1 or s == (GATES,)
                            else np.zeros(int(np.prod(s))) for s in _SHAPES])
    mean, square, step = np.zeros_like(model), np.zeros_like(model), 0
    labels = np.array(labels, float)
    while bags and step < STEPS:
        for chosen in np.array_split(random.permutation(len(bags)), -(-len(bags) // BATCH_DOCUMENTS)):
            doc = np.repeat(np.arange(len(chosen)), [len(bags[k]) for k in chosen])
            change = _gradient(model, doc, np.concatenate([bags[k] for k in chosen]), labels[chosen]) + 1e-5 * model
            step += 1
            mean += 0.1 * (change - mean)
            square += 0.001 * (change * change - square)
            model -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn the model from labels.quality; without labels every score is one half."""
    return fit_in_task(labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, rows), _fit)


def score_quality(docs: DataFrame, model: np.ndarray, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every document, then its score from 0 to 1; an empty text is an empty passage."""
    def score(text: pa.Array) -> pa.Array:
        scores = []
        for _, texts in text_blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
            doc, x = passages(texts)
            scores.append(_forward(model, doc, x, len(texts))[0])
        return pa.array(np.concatenate(scores).astype(float) if scores else np.zeros(0))

    texts = numbered_texts(docs, keep)
    return texts.select("row", F.arrow_udf(score, "double")("text").alias("score")).select("row.*", "score")
