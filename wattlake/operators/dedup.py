"""Latest-delivery-wins deduplication.

A key keeps the row of its latest delivery: greatest ``ingested_at``, then
greatest ``batch_id``, then greatest ``record_id``.  This is one aggregation
(``max_by`` over the lineage struct) rather than a window, so Spark combines
repeated deliveries map-side before the shuffle: a key re-delivered many times
never sends more than one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE = ("ingested_at", "batch_id", "record_id")


def delivery_order(*cols: str) -> Column:
    """Ordering struct: later delivery compares greater."""
    return F.struct(*[F.col(c) for c in (cols or LINEAGE)])


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                   order: Column | None = None) -> DataFrame:
    """One row per ``keys``: the payload of the latest delivery."""
    order = delivery_order() if order is None else order
    win = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_latest")
    return df.groupBy(*keys).agg(win).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
