"""Raw landing feeds and dimension tables, read as Parquet.

The feeds are read with their landing schema; nothing is parsed here, so the
scan keeps column pruning and predicate pushdown for every later plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.settings import join_path

FEED_TABLES = ("dayahead_feed", "intraday_feed", "load_feed", "generation_feed")
DIMENSION_TABLES = ("zone_master", "fuel_quotes", "ingest_batches")

_DELIVERY = "record_id bigint, batch_id bigint, ingested_at timestamp, ts_text string, bidding_zone string"

# Landing schemas, declared so reads never infer them from file footers.
LANDING_SCHEMAS = {
    "dayahead_feed": f"{_DELIVERY}, price_text string",
    "intraday_feed": f"{_DELIVERY}, vwap_text string, volume_text string",
    "load_feed": f"{_DELIVERY}, series string, load_mw double",
    "generation_feed": f"{_DELIVERY}, psr_type string, measure string, mw double",
    "zone_master": "zone_code string, zone_name string, eic string, currency string, timezone string",
    "fuel_quotes": ("quote_id bigint, trade_date date, commodity string, hub string, price double, "
                    "unit string, published_at timestamp"),
    "ingest_batches": ("batch_id bigint, dataset string, zone_requested string, window_start timestamp, "
                       "window_end timestamp, run_kind string, started_at timestamp, finished_at timestamp, "
                       "status string, attempts int, message string"),
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landing table ``<source_dir>/<name>.parquet`` with its declared schema."""
    path = join_path(source_dir, f"{name}.parquet")
    schema = LANDING_SCHEMAS.get(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_zone_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "zone_master")


def read_fuel_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fuel_quotes")


def read_ingest_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ingest_batches")
