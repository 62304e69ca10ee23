"""Train small text models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.corpus import map_blocks


def share_of_ids(column: str, modulus: int) -> Column:
    """A number from 0 to modulus - 1 that splits ids evenly; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of at most `rows` documents with a label of 0 or 1, drawn by a hash of their ids.

    Only the drawn ids travel to the documents, so the corpus is read but not shuffled.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & usable).select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn), "doc_id").select("text", "label"))


def fit_in_task(sample: DataFrame, fit: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Train on a bounded sample in one task and return the model's parameters as one array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([fit(batches).astype(np.float32).tobytes()], pa.binary())], ["model"])

    # the order of rows decides the result of gradient steps, so it is fixed
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label")
    fitted = map_blocks(ordered, run, "model binary").first()
    # without any labelled document no task runs
    return np.frombuffer(fitted.model, np.float32) if fitted else fit(iter(())).astype(np.float32)
