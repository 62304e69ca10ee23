"""Export jobs: a zone's prices as CSV, any table without time zone, and a
clean per-dataset bundle for one zone and date range.

Exports write under ``out_dir`` (default: a new folder under the session's
lake root) and return what was written, read back from the files.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake import schemas as S
from wattlake.functions.parsing import normalize_zone
from wattlake.plans.inputs import MarketInputs
from wattlake.settings import join_path, new_run_folder, utc_instant
from wattlake.sources import files

PRICE_CSV_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("zone", T.StringType(), True),
    T.StructField("price_eur_mwh", T.DoubleType(), True),
])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or join_path(new_run_folder(spark, name), "export")


def _default_zone(prices: DataFrame) -> str:
    return prices.agg(F.min("zone")).first()[0] or ""


def csv_export(spark: SparkSession, source_dir: str, zone: str | None = None,
               out_dir: str | None = None) -> DataFrame:
    """A zone's day-ahead prices as a CSV folder with header (time order);
    returns the rows read back from the files."""
    m = MarketInputs(spark, source_dir)
    prices = m.day_ahead
    zone = _default_zone(prices) if zone is None else zone
    rows = prices.where(F.col("zone") == normalize_zone(F.lit(zone))).select(
        "timestamp", "zone", "price_eur_mwh")
    path = join_path(_out(spark, out_dir, "csv_export"), f"day_ahead_prices_{zone.strip().upper()}")
    files.write_csv(rows, path, ordered_by="timestamp")
    back = files.read_csv(spark, path, PRICE_CSV_SCHEMA)
    return back.select(F.col("timestamp").cast("timestamp").alias("timestamp"), "zone", "price_eur_mwh")


def export_table(spark: SparkSession, source_dir: str, dataset: str = S.DAY_AHEAD,
                 out_dir: str | None = None) -> DataFrame:
    """A clean table with its time zone stripped (timestamp_ntz, UTC wall
    clock) written as Parquet; returns the written rows."""
    m = MarketInputs(spark, source_dir)
    cols = [c for c in S.public_columns(dataset) if c not in ("year", "month")]
    table = files.strip_time_zone(m.public(dataset).select(*cols))
    path = join_path(_out(spark, out_dir, "export_table"), dataset)
    files.write_parquet(table, path)
    return spark.read.parquet(path)


def export_bundle(spark: SparkSession, source_dir: str, zone: str | None = None,
                  start_date: date | None = None, end_date: date | None = None,
                  out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """For one zone and ``[start_date, end_date + 1 day)``: one folder per
    non-empty dataset, rows in time order with naive UTC times.

    The row counts of all four datasets come from one aggregation (a handful
    of summary rows reach the driver); only non-empty datasets are written.
    Defaults: the smallest zone code with prices and its whole history."""
    m = MarketInputs(spark, source_dir)
    zone = _default_zone(m.day_ahead) if zone is None else zone
    z = normalize_zone(F.lit(zone))
    start = utc_instant(datetime.combine(start_date, datetime.min.time())) if start_date else None
    end = utc_instant(datetime.combine(end_date, datetime.min.time())) + timedelta(days=1) if end_date else None

    def sliced(ds: str) -> DataFrame:
        df = m.public(ds).where(F.col("zone") == z)
        if start is not None:
            df = df.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
        if end is not None:
            df = df.where(F.col("timestamp") < F.lit(end).cast("timestamp"))
        cols = [c for c in S.public_columns(ds) if c not in ("year", "month")]
        return files.strip_time_zone(df.select(*cols))

    parts = {ds: sliced(ds) for ds in S.DATASETS}
    summary = None
    for ds, df in parts.items():
        s = df.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_timestamp"),
                   F.max("timestamp").alias("last_timestamp")).select(F.lit(ds).alias("dataset"), "*")
        summary = s if summary is None else summary.unionByName(s)
    counts = {r.dataset: r.rows for r in summary.collect()}
    root = _out(spark, out_dir, "export_bundle")
    written = []
    for ds, df in parts.items():
        if counts.get(ds, 0) == 0:
            continue
        path = join_path(root, ds)
        if fmt == "csv":
            files.write_csv(df, path, ordered_by="timestamp")
        else:
            files.write_parquet(df, path, ordered_by="timestamp")
        written.append(ds)
    result = None
    for ds in written:
        path = join_path(root, ds)
        back = (files.read_csv(spark, path, parts[ds].schema) if fmt == "csv" else spark.read.parquet(path))
        s = back.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_timestamp"),
                     F.max("timestamp").alias("last_timestamp")).select(F.lit(ds).alias("dataset"), "*")
        result = s if result is None else result.unionByName(s)
    if result is None:
        schema = "dataset string, rows bigint, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz"
        return spark.createDataFrame([], schema)
    return result
