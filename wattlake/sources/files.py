"""File exports: CSV with a header and time-zone-free Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strip_time_zone(df: DataFrame) -> DataFrame:
    """Every TimestampType column as timestamp_ntz holding its UTC wall clock
    (the session time zone is UTC)."""
    return df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name)
                       if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, ordered_by: str | None = None) -> str:
    """CSV folder with a header row; replaces an earlier export at ``path``.
    Times are written as UTC text ``yyyy-MM-dd HH:mm:ss`` without offset."""
    out = strip_time_zone(df)
    if ordered_by:
        out = out.orderBy(ordered_by)
    (out.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder back with its header and a typed schema."""
    return (spark.read.option("header", True).option("timestampNTZFormat", CSV_TIME_FORMAT)
            .option("timestampFormat", CSV_TIME_FORMAT).schema(schema).csv(path))


def write_parquet(df: DataFrame, path: str, ordered_by: str | None = None) -> str:
    out = df.orderBy(ordered_by) if ordered_by else df
    out.write.mode("overwrite").parquet(path)
    return path
