"""What the corpus operators share: how documents enter them and how keys meet across documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Stands for a null document id, so such rows come last.
LAST_ID = (1 << 63) - 1


def numbered_texts(docs: DataFrame, keep: Sequence[str] = (), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, text, row) of every document; `row` holds the columns to keep, apart from all working columns.

    A null id counts as the largest one, a null text as empty.
    """
    kept = [F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row")] if keep else []
    return docs.select(F.coalesce(docs[f"`{id_column}`"].cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce(docs[f"`{text_column}`"].cast("string"), F.lit("")).alias("text"), *kept)


def map_blocks(texts: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str | StructType) -> DataFrame:
    """Run a function over the Arrow batches of every partition."""
    return texts.mapInArrow(function, schema)


def met_elsewhere(keys: DataFrame, other: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows of (key, id) whose key another row holds with an id for which other(its id, this id) is true.

    A semi-join of the table with itself: Spark shuffles the table once for both sides, and splits the
    partition of a key that very many documents hold.
    """
    mine, theirs = keys.alias("mine"), keys.alias("theirs")
    return mine.join(theirs, (F.col("mine.key") == F.col("theirs.key"))
                     & other(F.col("theirs.id"), F.col("mine.id")), "left_semi")


#: Slots of `maybe_among`, a bit each: the filter takes 1 MiB whatever it holds.  BUCKET of them come in one row.
FILTER_SLOTS, BUCKET = 1 << 23, 1 << 15


def maybe_among(key: str, wanted: DataFrame) -> Column:
    """True for every value of `key` that the only column of `wanted` holds, and by chance for some others.

    Put before a join that settles the matter, it keeps rows without a partner out of the shuffle.  The more keys are
    wanted, the fewer others it keeps out.
    """
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_SLOTS))

    rows = (wanted.select(slot(wanted.columns[0]).alias("slot")).groupBy(F.floor(F.col("slot") / BUCKET).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("slot") % BUCKET).alias("bits")).collect())
    bits = np.zeros((FILTER_SLOTS // BUCKET, BUCKET // 8), np.uint8)
    for bucket, found in rows:
        bits[bucket] = np.frombuffer(found, np.uint8)
    bits = bits.reshape(-1)

    def hit(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy()
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return F.arrow_udf(hit, "boolean")(slot(key))


def keys_by_document(keys: DataFrame) -> DataFrame:
    """(id, keys): the keys of each document in one array, at most one for each place of its text."""
    return keys.groupBy("id").agg(F.collect_list("key").alias("keys"))


def listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of every entry of a column of long arrays."""
    column = column.fill_null([]) if column.null_count else column
    sizes = np.diff(column.offsets.to_numpy())
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
