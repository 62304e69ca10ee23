"""Ingest of intraday files whose providers name their columns differently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import schemas as S
from wattlake.operators import ingest
from wattlake.operators.dimension import known_zones
from wattlake.settings import new_run_folder, use_utc
from wattlake.sources import feeds, lake

DELIVERY_COLUMNS = ("record_id", "batch_id", "ingested_at", "ts_text", "bidding_zone")


def intraday_columns(file: DataFrame) -> DataFrame:
    """The file in the layout of the intraday feed.

    The price is the first value column named after a price or VWAP, else the
    first one; the volume is the first one named so, else 0.  Case does not matter."""
    values = [c for c in file.columns if c.lower() not in DELIVERY_COLUMNS]

    def first(*words: str) -> str | None:
        return next((c for c in values if any(w in c.lower() for w in words)), None)

    def text(name: str | None, otherwise: str | None) -> Column:
        return (F.lit(otherwise) if name is None else F.col("`" + name.replace("`", "``") + "`")).cast("string")

    price = first("price", "vwap") or next(iter(values), None)
    return file.select(*[F.col(c).alias(c) for c in DELIVERY_COLUMNS], text(price, None).alias("vwap_text"),
                       text(first("volume"), "0.0").alias("volume_text"))


def ingest_intraday_files(spark: SparkSession, source_dir: str, files: Sequence[str],
                          lake_root: str | None = None) -> DataFrame:
    """Rebuild the intraday table of the lake from the providers' Parquet files.

    `source_dir` holds the zone dimension.  All files pass the intraday ingest
    rules together; rejected rows go to the quarantine."""
    use_utc(spark)
    root = lake_root or new_run_folder(spark, "ingest_intraday_files")
    rows = reduce(DataFrame.unionByName, [intraday_columns(spark.read.parquet(path)) for path in files])
    checked = ingest.check_intraday(rows, known_zones(feeds.read_zone_master(spark, source_dir)))
    lake.write_table(ingest.stored_rows(S.INTRADAY, ingest.clean_intraday(checked)), root, S.INTRADAY)
    lake.write_quarantine(checked.rejected_deliveries, root, S.INTRADAY)
    return lake.read_table(spark, root, S.INTRADAY).select(*S.public_columns(S.INTRADAY))
