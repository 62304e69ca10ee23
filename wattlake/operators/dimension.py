"""Zone dimension: validation and attribute lookup.

The dimension is joined as a broadcast only after its size has been checked
against ``max_broadcast_rows``; a larger dimension falls back to a regular
shuffle join chosen by the planner.  For validation only the distinct codes
matter: up to ``MAX_CODE_SET`` of them are collected once (the collect is the
size check) into a local relation, which broadcasts without a shuffle stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.parsing import normalize_zone

MAX_BROADCAST_ROWS = 200_000
MAX_CODE_SET = 50_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows (Parquet footers answer it
    for a plain scan), so it is cheap for a dimension and stays bounded for a
    table that has grown unexpectedly.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def code_set(codes: DataFrame, flag: str, max_codes: int = MAX_CODE_SET) -> DataFrame:
    """Distinct ``zone`` codes with a column ``flag`` that is true.

    Up to ``max_codes`` of them become a local relation, which broadcasts
    without a shuffle; the bounded collect is the size check."""
    codes = codes.select("zone").where(F.col("zone").isNotNull()).distinct()
    first = codes.limit(max_codes + 1).collect()
    if len(first) > max_codes:
        return codes.withColumn(flag, F.lit(True))
    local = codes.sparkSession.createDataFrame(sorted(first), "zone string")
    return F.broadcast(local.withColumn(flag, F.lit(True)))


def known_zones(zone_master: DataFrame) -> DataFrame:
    """Distinct canonical zone codes ``(zone, _known)`` for a validity join."""
    return code_set(zone_master.select(normalize_zone("zone_code").alias("zone")), "_known")


def flag_known_zone(df: DataFrame, zones: DataFrame, zone_col: str = "zone") -> DataFrame:
    """Add boolean ``zone_known``: the normalised zone is in the dimension."""
    joined = df.join(zones.withColumnRenamed("zone", "_dim_zone"),
                     F.col(zone_col) == F.col("_dim_zone"), "left")
    return (joined.withColumn("zone_known", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_dim_zone", "_known"))


def zone_attributes(zone_master: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``zone, eic, zone_name, timezone, currency`` keyed by canonical code."""
    dim = zone_master.select(
        normalize_zone("zone_code").alias("zone"), "eic", "zone_name", "timezone", "currency")
    return bounded_broadcast(dim, max_rows)


def zone_lookup(records: DataFrame, zone_master: DataFrame) -> DataFrame:
    """Attach zone attributes to each record; ``known`` flags a dimension hit.

    ``records`` must carry ``record_id`` and a raw ``bidding_zone``; rows whose
    zone is NULL after normalisation are left out.
    """
    dim = zone_attributes(zone_master).withColumn("_hit", F.lit(True))
    base = (records.select("record_id", normalize_zone("bidding_zone").alias("zone"))
            .where(F.col("zone").isNotNull()))
    out = base.join(dim, "zone", "left")
    return out.select(
        "record_id", "zone", "eic", "zone_name", "timezone",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("known"))
