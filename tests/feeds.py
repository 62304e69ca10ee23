"""Small hand-built landing feeds (made up for the tests, odd rows included)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

T0 = datetime(2026, 3, 2, 6, 0)

DAY_AHEAD_SCHEMA = ("record_id bigint, batch_id bigint, ingested_at timestamp, ts_text string, "
                    "bidding_zone string, price_text string")
INTRADAY_SCHEMA = ("record_id bigint, batch_id bigint, ingested_at timestamp, ts_text string, "
                   "bidding_zone string, vwap_text string, volume_text string")
LOAD_SCHEMA = ("record_id bigint, batch_id bigint, ingested_at timestamp, ts_text string, "
               "bidding_zone string, series string, load_mw double")
GENERATION_SCHEMA = ("record_id bigint, batch_id bigint, ingested_at timestamp, ts_text string, "
                     "bidding_zone string, psr_type string, measure string, mw double")
ZONE_SCHEMA = "zone_code string, zone_name string, eic string, currency string, timezone string"

# Zone dimension for the tests (all invented): a half-hour offset, a zone without summer time, other currencies.
ZONES = [
    ("VAR", "Half-hour clock", "00T-VAR", "INR", "Asia/Kolkata"),
    ("KEL_1", "No summer time", "00T-KEL", "ISK", "Atlantic/Reykjavik"),
    ("OST", "Summer time from April on", "00T-OST", "NZD", "Pacific/Auckland"),
]


def zone_master(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ZONES, ZONE_SCHEMA)


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def write_folder(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write tables as ``<folder>/<name>.parquet`` (a landing folder)."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
